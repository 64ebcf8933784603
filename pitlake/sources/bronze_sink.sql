-- Latest landing per source, period and filename, with its payload size.
SELECT source, period_date, filename, uri, file_id, fetched_at, published_date,
       coalesce(octet_length(content), 0) AS n_bytes
FROM report_files
QUALIFY row_number() OVER (PARTITION BY source, period_date, filename ORDER BY fetched_at DESC, file_id DESC) = 1
