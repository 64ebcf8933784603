-- One file per source, period and stem by extension priority, then the latest landing.
WITH f AS (
  SELECT file_id, source, period_date, filename, uri, fetched_at,
         lower(regexp_extract(filename, '\.([^.]*)$', 1)) AS ext,
         regexp_extract(filename, '^(.*)\.[^.]*$', 1) AS stem
  FROM report_files WHERE contains(filename, '.')
), p AS (
  SELECT *, CASE
      WHEN source = 'posoco' THEN list_position(['csv', 'pdf'], ext)
      WHEN source = 'gst' THEN list_position(['xlsx', 'pdf', 'csv'], ext)
      WHEN source = 'railway' THEN list_position(['pdf', 'xlsx', 'csv'], ext) END AS prio
  FROM f
)
SELECT source, period_date, stem, filename, uri, file_id FROM p WHERE prio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, period_date, stem ORDER BY prio, fetched_at DESC, file_id DESC) = 1
