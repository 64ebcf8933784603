-- Rows per feature date and name in the merged vintage store.
WITH store AS (
  SELECT ticker, feature_date, feature_name, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value
  FROM feature_vintages GROUP BY ALL
)
SELECT feature_date, feature_name, count(*) AS n_rows FROM store GROUP BY ALL
