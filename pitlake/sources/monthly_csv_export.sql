-- Lines of the freight CSV of each written month.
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
), res AS (
SELECT m.month, coalesce(man.document_id, v.document_id) AS document_id,
       CASE WHEN man.document_id IS NOT NULL THEN 'manifest' WHEN v.document_id IS NOT NULL THEN 'search'
            ELSE 'none' END AS origin
FROM months m LEFT JOIN man ON man.month = strftime(m.month, '%Y-%m') LEFT JOIN vote v ON v.month = m.month
), joined AS (
  SELECT p.page_id, r.month AS check_month, regexp_replace(regexp_replace(regexp_replace(p.html, '<[^>]*>', ' ', 'g'), '&nbsp;|&amp;', ' ', 'g'), '[\t\n\x0B\f\r\x{85}\pZ]+', ' ', 'g') AS text
  FROM res r JOIN release_pages p ON p.kind = 'release' AND p.document_id = r.document_id
), pages_in AS (
  SELECT * FROM joined
  WHERE regexp_matches(text, '(?i)during\s+' || strftime(check_month, '%B') || ',?\s+' || strftime(check_month, '%Y') || '\b')
), m AS (
  SELECT page_id, check_month, text,
         regexp_extract_all(text, '(?i)([0-9]+(?:\.[0-9]+)?)\s*MT\s+in\s+([A-Za-z][A-Za-z0-9 &()./''\-]*?)(,|\s+and\s+|\s+during\b|\s+as against\b|\.|$)', 1) AS tons,
         regexp_extract_all(text, '(?i)([0-9]+(?:\.[0-9]+)?)\s*MT\s+in\s+([A-Za-z][A-Za-z0-9 &()./''\-]*?)(,|\s+and\s+|\s+during\b|\s+as against\b|\.|$)', 2) AS labels
  FROM pages_in
), e AS (
  SELECT page_id, check_month, i AS pos, CAST(tons[i] AS DOUBLE) AS freight_mt,
         regexp_replace(labels[i], '^[ .\-]+|[ .\-]+$', '', 'g') AS label
  FROM m, generate_series(1, len(tons)) g(i)
), kept_mentions AS (
  SELECT * FROM e
  WHERE label <> '' AND NOT regexp_matches(label, '[0-9]')
    AND NOT contains(lower(label), lower(strftime(check_month, '%B')))
    AND lower(label) NOT IN ('freight', 'freight loading')
), firsts AS (
  SELECT page_id, check_month, label, arg_min(freight_mt, pos) AS freight_mt, min(pos) AS first_pos
  FROM kept_mentions GROUP BY page_id, check_month, label
), mentions AS (
  SELECT page_id, check_month, label, freight_mt,
         CAST(row_number() OVER (PARTITION BY page_id, check_month ORDER BY first_pos) AS INTEGER) AS position
  FROM firsts
), counts AS (
  SELECT check_month AS month, CAST(count(*) AS INTEGER) AS n_labels FROM mentions GROUP BY 1
), csv_lines AS (
  SELECT 'railway_' || strftime(month, '%Y-%m') || '.csv' AS filename, 1 AS line_no,
         'commodity,freight_mt,freight_revenue_cr' AS line
  FROM counts WHERE n_labels >= 3
  UNION ALL
  SELECT 'railway_' || strftime(m.check_month, '%Y-%m') || '.csv', m.position + 1,
         replace(replace(m.label, '"', ''), ',', ' ') || ',' || CAST(m.freight_mt AS VARCHAR) || ','
  FROM mentions m JOIN counts c ON c.month = m.check_month WHERE c.n_labels >= 3
)
SELECT filename, CAST(line_no AS INTEGER) AS line_no, line FROM csv_lines
