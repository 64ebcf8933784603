-- Return from one month first to the next per company; none for the last date.
WITH cur AS (
  SELECT ticker, name, sector, state
  FROM listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) = 1
), norm AS (
  SELECT quote_date AS date, substr(symbol, 1, length(symbol) - 3) AS ticker, close
  FROM daily_closes
  WHERE quote_date <= DATE '2024-12-01' AND symbol LIKE '%.NS' AND close IS NOT NULL AND NOT isnan(close)
), panel AS (
  SELECT date, ticker, avg(close) AS close FROM norm WHERE ticker IN (SELECT ticker FROM cur) GROUP BY ALL
), dates AS (
  SELECT CAST(d AS DATE) AS rebalance_date FROM generate_series(DATE '2022-02-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(d)
), grid AS (
  SELECT d.rebalance_date, c.ticker FROM dates d, cur c
), at_t AS (
  SELECT g.rebalance_date, g.ticker, p.date AS price_date, p.close
  FROM grid g LEFT JOIN panel p ON p.ticker = g.ticker AND p.date <= g.rebalance_date
  QUALIFY row_number() OVER (PARTITION BY g.rebalance_date, g.ticker ORDER BY p.date DESC NULLS LAST) = 1
), nxt AS (
  SELECT a.rebalance_date, a.ticker, a.close AS c0, b.close AS c1
  FROM at_t a JOIN at_t b ON b.ticker = a.ticker AND b.rebalance_date = a.rebalance_date + INTERVAL 1 MONTH
)
SELECT rebalance_date, ticker, CASE WHEN c0 <> 0 THEN c1 / c0 - 1 END AS fwd_ret FROM nxt
