-- For each month first from 2023-01-01 to 2024-12-01, ticker and feature: among vintages
-- published by then, the greatest feature_date, then published_date. Inequality join.
WITH store AS (
  SELECT ticker, feature_date, feature_name, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value
  FROM feature_vintages
  GROUP BY ticker, feature_date, feature_name, published_date
), dates AS (
  SELECT CAST(d AS DATE) AS rebalance_date
  FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(d)
), cand AS (
  SELECT d.rebalance_date, s.*,
         row_number() OVER (PARTITION BY d.rebalance_date, s.ticker, s.feature_name
                            ORDER BY s.feature_date DESC, s.published_date DESC) AS rn
  FROM dates d JOIN store s ON s.published_date <= d.rebalance_date
)
SELECT rebalance_date, ticker, feature_name, feature_date, published_date, value FROM cand WHERE rn = 1
