-- z of each public value across tickers per feature date and name, as of 2024-12-31.
WITH store AS (
  SELECT ticker, feature_date, feature_name, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value
  FROM feature_vintages GROUP BY ALL
), pit AS (
  SELECT * FROM store WHERE published_date <= DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY ticker, feature_date, feature_name ORDER BY published_date DESC) = 1
)
SELECT ticker, feature_date, feature_name, value,
       CASE WHEN max(value) OVER w = min(value) OVER w THEN 0.0
            ELSE (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z
FROM pit WINDOW w AS (PARTITION BY feature_date, feature_name)
