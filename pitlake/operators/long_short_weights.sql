-- Long/short weights from percentiles on dates with 5 or more signals.
WITH cur AS (
  SELECT ticker FROM listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) = 1
), store AS (
  SELECT ticker, feature_date, feature_name, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value
  FROM feature_vintages GROUP BY ALL
), dates AS (
  SELECT CAST(d AS DATE) AS t FROM generate_series(DATE '2023-02-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(d)
), sig AS (
  SELECT d.t AS rebalance_date, s.ticker, s.value AS signal
  FROM dates d JOIN store s ON s.published_date <= d.t AND s.feature_name = 'gst_eway_composite'
  WHERE s.ticker IN (SELECT ticker FROM cur)
  QUALIFY row_number() OVER (PARTITION BY d.t, s.ticker ORDER BY s.feature_date DESC, s.published_date DESC) = 1
), pr AS (
  SELECT rebalance_date, ticker, signal,
         (rank() OVER (PARTITION BY rebalance_date ORDER BY signal)
          + (count(*) OVER (PARTITION BY rebalance_date, signal) - 1) / 2.0)
         / count(*) OVER (PARTITION BY rebalance_date) AS pct,
         count(*) OVER (PARTITION BY rebalance_date) AS n_signals
  FROM sig
), lw AS (
  SELECT rebalance_date, ticker, signal, pct,
         CASE WHEN pct >= 0.7 THEN 0.5 / sum(CASE WHEN pct >= 0.7 THEN 1 ELSE 0 END) OVER (PARTITION BY rebalance_date)
              WHEN pct <= 0.3 THEN -0.5 / sum(CASE WHEN pct <= 0.3 THEN 1 ELSE 0 END) OVER (PARTITION BY rebalance_date)
              ELSE 0.0 END AS weight
  FROM pr WHERE n_signals >= 5
)
SELECT rebalance_date, ticker, weight FROM lw
