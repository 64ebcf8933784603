-- The newest 500 public rows of KOVALSTEEL as of 2024-12-31, numbered from the newest.
WITH store AS (
  SELECT ticker, feature_date, feature_name, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value
  FROM feature_vintages GROUP BY ALL
), pit AS (
  SELECT * FROM store WHERE published_date <= DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY ticker, feature_date, feature_name ORDER BY published_date DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY feature_date DESC, ticker, feature_name) AS INTEGER) AS rank,
       ticker, feature_date, feature_name, value, published_date
FROM pit WHERE ticker = 'KOVALSTEEL'
ORDER BY feature_date DESC, ticker, feature_name
LIMIT 500
