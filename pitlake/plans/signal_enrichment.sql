-- Leaderboard rows with name, sector and state of the current listing.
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
), cur AS (
  SELECT ticker, name, sector, state
  FROM listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) = 1
)
SELECT b.rank, b.ticker, b.value, c.name, c.sector, c.state FROM board b LEFT JOIN cur c USING (ticker)
