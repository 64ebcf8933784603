-- IC of the equal-weight z blend of the three headline factors at each month first 2023-02..2024-11.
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
  SELECT CAST(d AS DATE) AS t FROM generate_series(DATE '2023-02-01', DATE '2024-11-01', INTERVAL 1 MONTH) g(d)
), sig AS (
  SELECT d.t AS rebalance_date, s.feature_name, s.ticker, s.value
  FROM dates d JOIN store s ON s.published_date <= d.t
  WHERE s.ticker IN (SELECT ticker FROM cur)
    AND s.feature_name IN ('posoco_industrial_yoy', 'gst_eway_composite', 'railway_freight_composite')
  QUALIFY row_number() OVER (PARTITION BY d.t, s.ticker, s.feature_name ORDER BY s.feature_date DESC, s.published_date DESC) = 1
), z AS (
  SELECT rebalance_date, ticker,
         CASE WHEN max(value) OVER w = min(value) OVER w THEN 0.0
              ELSE (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z
  FROM sig WINDOW w AS (PARTITION BY rebalance_date, feature_name)
), score AS (
  SELECT rebalance_date, ticker, sum(z) AS score FROM z GROUP BY 1, 2
), pairs AS (
  SELECT s.rebalance_date, s.score, f.fwd_ret,
         rank() OVER (PARTITION BY s.rebalance_date ORDER BY s.score)
           + (count(*) OVER (PARTITION BY s.rebalance_date, s.score) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY s.rebalance_date ORDER BY f.fwd_ret)
           + (count(*) OVER (PARTITION BY s.rebalance_date, f.fwd_ret) - 1) / 2.0 AS ry
  FROM score s JOIN fwd f USING (rebalance_date, ticker) WHERE f.fwd_ret IS NOT NULL
)
SELECT rebalance_date, corr(rx, ry) AS ic, count(*) AS n_pairs FROM pairs GROUP BY 1
HAVING count(*) >= 3 AND min(score) < max(score) AND min(fwd_ret) < max(fwd_ret)
