-- Bar length, sign and staleness of each leaderboard row.
WITH store AS (
  SELECT ticker, feature_date, feature_name, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value
  FROM feature_vintages GROUP BY ALL
), latest AS (
  SELECT ticker, feature_date, value, published_date FROM store
  WHERE feature_name = 'gst_eway_composite' AND published_date <= DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY feature_date DESC, published_date DESC) = 1
), board AS (
  SELECT CAST(row_number() OVER (ORDER BY value DESC, ticker) AS INTEGER) AS rank, * FROM latest
), peak AS (
  SELECT CASE WHEN max(abs(value)) = 0 THEN 1.0 ELSE max(abs(value)) END AS pk, max(feature_date) AS newest FROM board
)
SELECT ticker, value, least(50.0, abs(value) / pk * 50.0) AS bar, CAST(sign(value) AS INTEGER) AS sign,
       DATE '2024-12-31' > newest AS stale
FROM board, peak
