-- IC summary of the equal-weight blend of the three headline factors read once at 2024-12-31,
-- feature dates 2023-06-01..2024-12-31, returns from each scored date to the next.
WITH cur AS (
  SELECT ticker FROM listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) = 1
), store AS (
  SELECT ticker, feature_date, feature_name, published_date,
         arg_max(value, (ingested_at, value, as_of_date)) AS value
  FROM feature_vintages
  WHERE feature_name IN ('posoco_industrial_yoy', 'gst_eway_composite', 'railway_freight_composite')
  GROUP BY ALL
), pit AS (
  SELECT * FROM store
  WHERE published_date <= DATE '2024-12-31' AND feature_date BETWEEN DATE '2023-06-01' AND DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY ticker, feature_date, feature_name ORDER BY published_date DESC) = 1
), z AS (
  SELECT feature_date, ticker,
         CASE WHEN max(value) OVER w = min(value) OVER w THEN 0.0
              ELSE (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z
  FROM pit WINDOW w AS (PARTITION BY feature_date, feature_name)
), score AS (
  SELECT feature_date AS d, ticker, sum(z) AS score FROM z GROUP BY 1, 2
), dates AS (
  SELECT d, lead(d) OVER (ORDER BY d) AS next_d FROM (SELECT DISTINCT d FROM score)
), px AS (
  SELECT quote_date AS date, substr(symbol, 1, length(symbol) - 3) AS ticker, avg(close) AS close
  FROM daily_closes
  WHERE symbol LIKE '%.NS' AND close IS NOT NULL AND NOT isnan(close)
    AND quote_date BETWEEN DATE '2023-06-01' AND DATE '2024-12-31' + 40
  GROUP BY ALL
), closes AS (
  SELECT dd.d, c.ticker, p.close
  FROM dates dd CROSS JOIN cur c LEFT JOIN px p ON p.ticker = c.ticker AND p.date <= dd.d
  QUALIFY row_number() OVER (PARTITION BY dd.d, c.ticker ORDER BY p.date DESC NULLS LAST) = 1
), fwd AS (
  SELECT dd.d, a.ticker, CASE WHEN a.close <> 0 THEN b.close / a.close - 1 END AS fwd_ret
  FROM dates dd JOIN closes a ON a.d = dd.d JOIN closes b ON b.d = dd.next_d AND b.ticker = a.ticker
), pairs AS (
  SELECT s.d, s.score, f.fwd_ret,
         rank() OVER (PARTITION BY s.d ORDER BY s.score)
           + (count(*) OVER (PARTITION BY s.d, s.score) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY s.d ORDER BY f.fwd_ret)
           + (count(*) OVER (PARTITION BY s.d, f.fwd_ret) - 1) / 2.0 AS ry
  FROM score s JOIN fwd f USING (d, ticker) WHERE f.fwd_ret IS NOT NULL
), ic AS (
  SELECT d, corr(rx, ry) AS ic FROM pairs GROUP BY d
  HAVING count(*) >= 3 AND min(score) < max(score) AND min(fwd_ret) < max(fwd_ret)
)
SELECT avg(ic) AS mean_ic,
       CASE WHEN count(*) >= 2 AND min(ic) < max(ic) THEN avg(ic) / stddev_samp(ic) END AS ic_ir,
       CASE WHEN count(*) >= 2 AND min(ic) < max(ic) THEN avg(ic) / stddev_samp(ic) * sqrt(count(*)) END AS t_stat,
       count(*) AS n_periods
FROM ic
