-- Payload format by leading bytes, and whether the extension agrees.
WITH f AS (
  SELECT file_id, source, filename,
         CASE WHEN content[1:4] = '%PDF'::BLOB THEN 'pdf'
              WHEN content[1:4] = '\x50\x4B\x03\x04'::BLOB AND source IN ('gst', 'railway') THEN 'xlsx'
              ELSE 'csv' END AS format,
         CASE WHEN contains(filename, '.') THEN lower(regexp_extract(filename, '\.([^.]*)$', 1)) END AS ext
  FROM report_files
)
SELECT file_id, source, filename, format, coalesce(ext = format, false) AS ext_agrees FROM f
