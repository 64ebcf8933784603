-- Bronze rows of posoco for periods 2024-01-01..2024-03-31: the latest landing per key.
SELECT source, period_date, filename, uri, fetched_at, published_date, coalesce(octet_length(content), 0) AS n_bytes
FROM report_files
WHERE source = 'posoco' AND period_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
QUALIFY row_number() OVER (PARTITION BY source, period_date, filename ORDER BY fetched_at DESC, file_id DESC) = 1
