-- Newest public value of gst_eway_composite per ticker on 2024-06-15.
WITH store AS (
  SELECT ticker, feature_date, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value
  FROM feature_vintages
  WHERE feature_name = 'gst_eway_composite' AND published_date <= DATE '2024-06-15'
  GROUP BY ticker, feature_date, published_date
)
SELECT ticker, feature_date, value, published_date
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY feature_date DESC, published_date DESC) AS rn
      FROM store)
WHERE rn = 1
