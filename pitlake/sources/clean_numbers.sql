-- Every extracted cell as a number under the plain and the e-way rule.
WITH c AS (
  SELECT uri, table_no, row_no, CAST(i - 1 AS INTEGER) AS cell_no, cells[i] AS text
  FROM cell_rows, generate_series(1, len(cells)) g(i)
), s AS (
  SELECT *,
    regexp_replace(replace(text, ',', ''), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS p,
    regexp_replace(replace(replace(text, ',', ''), '₹', ''), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS e
  FROM c
)
SELECT uri, table_no, row_no, cell_no, text,
       CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(p AS DOUBLE) END AS plain,
       CASE WHEN regexp_full_match(e, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(e AS DOUBLE) END AS eway
FROM s
