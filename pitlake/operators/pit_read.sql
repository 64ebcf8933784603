-- What was public on 2024-06-15: the newest vintage of each ticker, date and feature,
-- taken from the merged vintage store.
WITH store AS (
  SELECT ticker, feature_date, feature_name, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value,
         arg_max(as_of_date, (ingested_at, value, as_of_date)) AS as_of_date,
         arg_min(source, (ingested_at, value, as_of_date)) AS source,
         arg_min(source_version, (ingested_at, value, as_of_date)) AS source_version
  FROM feature_vintages
  GROUP BY ticker, feature_date, feature_name, published_date
), visible AS (
  SELECT * FROM store WHERE published_date <= DATE '2024-06-15'
)
SELECT v.ticker, v.feature_date, v.feature_name, v.value, v.published_date, v.as_of_date, v.source, v.source_version
FROM visible v
WHERE v.published_date = (SELECT max(x.published_date) FROM visible x
                          WHERE x.ticker = v.ticker AND x.feature_date = v.feature_date
                            AND x.feature_name = v.feature_name)
