-- Dates, public factor rows and price rows of the default backtest, and the first failing check.
WITH cur AS (
  SELECT ticker FROM listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) = 1
), c AS (
  SELECT 23 AS n_rebalance_dates,
         (SELECT count(*) FROM (SELECT DISTINCT ticker, feature_date, published_date FROM feature_vintages
           WHERE feature_name = 'gst_eway_composite' AND published_date <= DATE '2024-12-01')) AS n_factor_rows,
         (SELECT count(*) FROM daily_closes
           WHERE quote_date BETWEEN DATE '2023-02-01' AND DATE '2024-12-01' AND symbol LIKE '%.NS'
             AND close IS NOT NULL AND NOT isnan(close)
             AND substr(symbol, 1, length(symbol) - 3) IN (SELECT ticker FROM cur)) AS n_price_rows
)
SELECT n_rebalance_dates, n_factor_rows, n_price_rows,
       n_rebalance_dates >= 2 AND n_factor_rows > 0 AND n_price_rows > 0 AS ready,
       CASE WHEN n_rebalance_dates < 2 THEN 'too_few_dates' WHEN n_factor_rows = 0 THEN 'no_factor_data'
            WHEN n_price_rows = 0 THEN 'no_prices' END AS reason
FROM c
