-- Public feature names on 2024-12-31 with their newest feature date and company count.
WITH store AS (
  SELECT ticker, feature_date, feature_name, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value
  FROM feature_vintages GROUP BY ALL
), pit AS (
  SELECT * FROM store WHERE published_date <= DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY ticker, feature_date, feature_name ORDER BY published_date DESC) = 1
)
SELECT feature_name, max(feature_date) AS latest_feature_date, count(DISTINCT ticker) AS n_tickers
FROM pit GROUP BY feature_name
