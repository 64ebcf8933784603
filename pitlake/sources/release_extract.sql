-- "n MT in label" mentions of release pages that state loading during their own month.
WITH pages_in AS (
  SELECT page_id, month AS check_month, text FROM (
    SELECT page_id, month, regexp_replace(regexp_replace(regexp_replace(html, '<[^>]*>', ' ', 'g'), '&nbsp;|&amp;', ' ', 'g'), '[\t\n\x0B\f\r\x{85}\pZ]+', ' ', 'g') AS text FROM release_pages WHERE kind = 'release')
  WHERE regexp_matches(text, '(?i)during\s+' || strftime(month, '%B') || ',?\s+' || strftime(month, '%Y') || '\b')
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
)
SELECT page_id, check_month AS month, label, freight_mt, position FROM mentions
