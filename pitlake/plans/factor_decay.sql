-- Mean and t-statistic of each feature's IC with the returns of the first to the twelfth month after it.
WITH cur AS (
  SELECT ticker FROM listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) = 1
), store AS (
  SELECT ticker, feature_date, feature_name, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value
  FROM feature_vintages GROUP BY ALL
), px AS (
  SELECT quote_date AS date, substr(symbol, 1, length(symbol) - 3) AS ticker, avg(close) AS close
  FROM daily_closes WHERE symbol LIKE '%.NS' AND close IS NOT NULL AND NOT isnan(close) GROUP BY ALL
), fdates AS (
  SELECT CAST(d AS DATE) AS t FROM generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(d)
), closes AS (
  SELECT d.t, c.ticker, p.close
  FROM fdates d CROSS JOIN cur c LEFT JOIN px p ON p.ticker = c.ticker AND p.date <= d.t
  QUALIFY row_number() OVER (PARTITION BY d.t, c.ticker ORDER BY p.date DESC NULLS LAST) = 1
), fwd AS (
  SELECT a.t AS rebalance_date, a.ticker, CASE WHEN a.close <> 0 THEN b.close / a.close - 1 END AS fwd_ret
  FROM closes a JOIN closes b ON b.ticker = a.ticker AND b.t = a.t + INTERVAL 1 MONTH
), dates AS (
  SELECT CAST(d AS DATE) AS t FROM generate_series(DATE '2023-01-01', DATE '2024-11-01', INTERVAL 1 MONTH) g(d)
), sig AS (
  SELECT d.t AS rebalance_date, s.feature_name, s.ticker, s.value
  FROM dates d JOIN store s ON s.published_date <= d.t
  WHERE s.ticker IN (SELECT ticker FROM cur)
  QUALIFY row_number() OVER (PARTITION BY d.t, s.ticker, s.feature_name ORDER BY s.feature_date DESC, s.published_date DESC) = 1
), pairs AS (
  SELECT s.feature_name, h.horizon, s.rebalance_date, s.value, f.fwd_ret,
         rank() OVER (PARTITION BY s.feature_name, h.horizon, s.rebalance_date ORDER BY s.value)
           + (count(*) OVER (PARTITION BY s.feature_name, h.horizon, s.rebalance_date, s.value) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY s.feature_name, h.horizon, s.rebalance_date ORDER BY f.fwd_ret)
           + (count(*) OVER (PARTITION BY s.feature_name, h.horizon, s.rebalance_date, f.fwd_ret) - 1) / 2.0 AS ry
  FROM sig s CROSS JOIN (SELECT CAST(h AS INTEGER) AS horizon FROM range(1, 13) r(h)) h
  JOIN fwd f ON f.ticker = s.ticker AND f.rebalance_date = s.rebalance_date + to_months(h.horizon - 1)
  WHERE f.fwd_ret IS NOT NULL AND s.value IS NOT NULL
), ic AS (
  SELECT feature_name, horizon, rebalance_date, corr(rx, ry) AS ic FROM pairs GROUP BY ALL
  HAVING count(*) >= 3 AND min(value) < max(value) AND min(fwd_ret) < max(fwd_ret)
)
SELECT feature_name, horizon, avg(ic) AS mean_ic,
       CASE WHEN count(*) >= 2 AND min(ic) < max(ic) THEN avg(ic) / stddev_samp(ic) * sqrt(count(*)) END AS t_stat,
       count(*) AS n_periods
FROM ic GROUP BY feature_name, horizon
