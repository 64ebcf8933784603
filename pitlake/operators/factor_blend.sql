-- Weighted z-score blend: gst_eway_composite 1.0, railway_freight_composite 0.5, others 0.
WITH store AS (
  SELECT ticker, feature_date, feature_name, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value
  FROM feature_vintages GROUP BY ALL
), pit AS (
  SELECT * FROM store WHERE published_date <= DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY ticker, feature_date, feature_name ORDER BY published_date DESC) = 1
), z AS (
  SELECT feature_date, ticker, feature_name,
         CASE WHEN max(value) OVER w = min(value) OVER w THEN 0.0
              ELSE (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z
  FROM pit WINDOW w AS (PARTITION BY feature_date, feature_name)
)
SELECT feature_date, ticker,
       sum(CASE feature_name WHEN 'gst_eway_composite' THEN 1.0 * z
                             WHEN 'railway_freight_composite' THEN 0.5 * z ELSE 0.0 END) AS score
FROM z GROUP BY feature_date, ticker
