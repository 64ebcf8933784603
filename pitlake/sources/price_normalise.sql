-- Vendor rows of listed companies for 2022-01-01..2024-12-31, without the exchange suffix,
-- dropping missing and NaN closes; repeats kept.
WITH cur AS (
  SELECT ticker, name, sector, state
  FROM listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) = 1
), norm AS (
  SELECT quote_date AS date, substr(symbol, 1, length(symbol) - 3) AS ticker, close
  FROM daily_closes
  WHERE quote_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' AND symbol LIKE '%.NS'
    AND close IS NOT NULL AND NOT isnan(close)
    AND substr(symbol, 1, length(symbol) - 3) IN (SELECT ticker FROM cur)
)
SELECT date, ticker, close FROM norm
