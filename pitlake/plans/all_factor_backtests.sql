-- The monthly long/short backtest of every stored feature name, 2023-02-01 to 2024-12-01.
WITH cur AS (
  SELECT ticker FROM listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) = 1
), store AS (
  SELECT ticker, feature_date, feature_name, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value
  FROM feature_vintages GROUP BY ALL
), dates AS (
  SELECT CAST(d AS DATE) AS t FROM generate_series(DATE '2023-02-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(d)
), sig AS (
  SELECT s.feature_name AS factor, d.t AS rebalance_date, s.ticker, s.value AS signal
  FROM dates d JOIN store s ON s.published_date <= d.t
  WHERE s.ticker IN (SELECT ticker FROM cur)
  QUALIFY row_number() OVER (PARTITION BY s.feature_name, d.t, s.ticker ORDER BY s.feature_date DESC, s.published_date DESC) = 1
), pr AS (
  SELECT factor, rebalance_date, ticker, signal,
         (rank() OVER (PARTITION BY factor, rebalance_date ORDER BY signal)
          + (count(*) OVER (PARTITION BY factor, rebalance_date, signal) - 1) / 2.0)
         / count(*) OVER (PARTITION BY factor, rebalance_date) AS pct,
         count(*) OVER (PARTITION BY factor, rebalance_date) AS n_signals
  FROM sig
), lw AS (
  SELECT factor, rebalance_date, ticker, signal, pct,
         CASE WHEN pct >= 0.7 THEN 0.5 / sum(CASE WHEN pct >= 0.7 THEN 1 ELSE 0 END) OVER (PARTITION BY factor, rebalance_date)
              WHEN pct <= 0.3 THEN -0.5 / sum(CASE WHEN pct <= 0.3 THEN 1 ELSE 0 END) OVER (PARTITION BY factor, rebalance_date)
              ELSE 0.0 END AS weight
  FROM pr WHERE n_signals >= 5
), px AS (
  SELECT quote_date AS date, substr(symbol, 1, length(symbol) - 3) AS ticker, avg(close) AS close
  FROM daily_closes
  WHERE symbol LIKE '%.NS' AND close IS NOT NULL AND NOT isnan(close)
    AND quote_date BETWEEN DATE '2023-02-01' AND DATE '2024-12-01'
  GROUP BY ALL
), closes AS (
  SELECT d.t, c.ticker, p.close
  FROM dates d CROSS JOIN cur c LEFT JOIN px p ON p.ticker = c.ticker AND p.date <= d.t
  QUALIFY row_number() OVER (PARTITION BY d.t, c.ticker ORDER BY p.date DESC NULLS LAST) = 1
), fwd AS (
  SELECT a.t AS rebalance_date, a.ticker, CASE WHEN a.close <> 0 THEN b.close / a.close - 1 END AS fwd_ret
  FROM closes a JOIN closes b ON b.ticker = a.ticker AND b.t = a.t + INTERVAL 1 MONTH
), factors AS (
  SELECT DISTINCT feature_name AS factor FROM feature_vintages
), periods AS (
  SELECT f.factor, d.t AS period_start FROM factors f, dates d WHERE d.t < DATE '2024-12-01'
), nsig AS (
  SELECT factor, rebalance_date, count(*) AS n FROM sig GROUP BY 1, 2
), traded AS (
  SELECT factor, rebalance_date, row_number() OVER (PARTITION BY factor ORDER BY rebalance_date) AS seq
  FROM nsig WHERE n >= 5 AND rebalance_date < DATE '2024-12-01'
), gross AS (
  SELECT w.factor, w.rebalance_date, sum(w.weight * coalesce(f.fwd_ret, 0.0)) AS gross
  FROM lw w LEFT JOIN fwd f USING (rebalance_date, ticker) GROUP BY 1, 2
), wk AS (
  SELECT t.factor, t.seq, w.ticker, w.weight FROM lw w JOIN traded t USING (factor, rebalance_date)
), chg AS (
  SELECT coalesce(a.factor, b.factor) AS factor, coalesce(a.seq, b.seq + 1) AS seq,
         abs(coalesce(a.weight, 0.0) - coalesce(b.weight, 0.0)) AS c
  FROM wk a FULL OUTER JOIN wk b ON a.factor = b.factor AND a.ticker = b.ticker AND b.seq = a.seq - 1
), turn AS (
  SELECT t.factor, t.rebalance_date, sum(c) AS turnover FROM chg JOIN traded t USING (factor, seq) GROUP BY 1, 2
), pairs AS (
  SELECT s.factor, s.rebalance_date, s.signal, f.fwd_ret,
         rank() OVER (PARTITION BY s.factor, s.rebalance_date ORDER BY s.signal)
           + (count(*) OVER (PARTITION BY s.factor, s.rebalance_date, s.signal) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY s.factor, s.rebalance_date ORDER BY f.fwd_ret)
           + (count(*) OVER (PARTITION BY s.factor, s.rebalance_date, f.fwd_ret) - 1) / 2.0 AS ry
  FROM sig s JOIN fwd f USING (rebalance_date, ticker)
  WHERE f.fwd_ret IS NOT NULL
), ic AS (
  SELECT factor, rebalance_date, corr(rx, ry) AS ic FROM pairs GROUP BY 1, 2
  HAVING count(*) >= 3 AND min(signal) < max(signal) AND min(fwd_ret) < max(fwd_ret)
), bt AS (
  SELECT p.factor, p.period_start,
         CASE WHEN coalesce(n.n, 0) >= 5 THEN coalesce(g.gross, 0.0) ELSE 0.0 END AS gross,
         CASE WHEN coalesce(n.n, 0) >= 5 THEN coalesce(tu.turnover, 0.0) ELSE 0.0 END AS turnover,
         CASE WHEN coalesce(n.n, 0) >= 5 THEN i.ic END AS ic,
         coalesce(n.n, 0) AS n_signals
  FROM periods p
  LEFT JOIN nsig n ON n.factor = p.factor AND n.rebalance_date = p.period_start
  LEFT JOIN gross g ON g.factor = p.factor AND g.rebalance_date = p.period_start
  LEFT JOIN turn tu ON tu.factor = p.factor AND tu.rebalance_date = p.period_start
  LEFT JOIN ic i ON i.factor = p.factor AND i.rebalance_date = p.period_start
), res AS (
  SELECT factor, period_start, gross, turnover, gross - 0.001 * turnover AS net, ic, n_signals FROM bt
)
SELECT * FROM res
