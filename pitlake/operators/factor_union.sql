-- Public rows of the three headline factors as of 2024-12-31.
WITH store AS (
  SELECT ticker, feature_date, feature_name, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value
  FROM feature_vintages GROUP BY ALL
), pit AS (
  SELECT * FROM store WHERE published_date <= DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY ticker, feature_date, feature_name ORDER BY published_date DESC) = 1
)
SELECT feature_date, ticker, feature_name, value FROM pit
WHERE feature_name IN ('posoco_industrial_yoy', 'gst_eway_composite', 'railway_freight_composite')
