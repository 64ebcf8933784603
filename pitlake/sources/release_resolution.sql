-- Release id per month 2022-01..2024-12: manifest, else search vote, else none.
WITH lines AS (
  SELECT line_no, regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS l
  FROM release_manifest
), kept AS (
  SELECT line_no,
         regexp_replace(split_part(l, ',', 1), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS month,
         regexp_replace(split_part(l, ',', 2), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS id
  FROM lines
  WHERE l <> '' AND NOT starts_with(l, '#') AND NOT starts_with(lower(l), 'month') AND contains(l, ',')
), man AS (
  SELECT month, CAST(id AS BIGINT) AS document_id, line_no FROM kept
  WHERE regexp_full_match(id, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY month ORDER BY line_no DESC) = 1
), ids AS (
  SELECT month, CAST(unnest(regexp_extract_all(html, 'PRID(?:=|%3[dD])([0-9]+)', 1)) AS BIGINT) AS document_id
  FROM release_pages WHERE kind = 'search'
), vote AS (
  SELECT month, document_id FROM (SELECT month, document_id, count(*) AS votes FROM ids GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY month ORDER BY votes DESC, document_id ASC) = 1
), months AS (
  SELECT CAST(d AS DATE) AS month FROM generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(d)
)
SELECT m.month, coalesce(man.document_id, v.document_id) AS document_id,
       CASE WHEN man.document_id IS NOT NULL THEN 'manifest' WHEN v.document_id IS NOT NULL THEN 'search'
            ELSE 'none' END AS origin
FROM months m LEFT JOIN man ON man.month = strftime(m.month, '%Y-%m') LEFT JOIN vote v ON v.month = m.month
