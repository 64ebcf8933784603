-- Monthly gst_eway features per company for 2023-01-01..2024-12-31, stamped with run date 2025-01-01.
WITH cs AS (
  SELECT source, observation_date,
         coalesce(dimensions['state'], dimensions['industry']) AS entity, dimensions['metric'] AS metric,
         arg_max(value, (ingested_at, value, bronze_uri)) AS value,
         arg_max(published_date, (ingested_at, value, bronze_uri)) AS published_date
  FROM observations GROUP BY ALL
), d AS (
  SELECT source, entity AS industry, observation_date, sum(value) AS v,
         max(CASE WHEN observation_date = last_day(observation_date) THEN published_date END) AS pub
  FROM cs
  WHERE (source = 'gst' AND metric = 'eway_value_cr') OR (source = 'railway' AND metric = 'freight_mt')
  GROUP BY ALL
), panel AS (
  SELECT source, industry, last_day(observation_date) AS month_end, arg_max(v, observation_date) AS value,
         max(pub) AS published_date
  FROM d GROUP BY ALL
), meas AS (
  SELECT p.source, p.industry, p.month_end, p.value, p.published_date,
         CASE WHEN p12.value <> 0 THEN p.value / p12.value - 1 END AS yoy,
         CASE WHEN p1.value <> 0 AND p2.value <> 0 THEN (p.value / p1.value - 1) - (p1.value / p2.value - 1) END AS accel
  FROM panel p
  LEFT JOIN panel p12 ON p12.source = p.source AND p12.industry = p.industry
       AND p12.month_end = last_day(date_trunc('month', p.month_end) - INTERVAL 12 MONTH)
  LEFT JOIN panel p1 ON p1.source = p.source AND p1.industry = p.industry
       AND p1.month_end = last_day(date_trunc('month', p.month_end) - INTERVAL 1 MONTH)
  LEFT JOIN panel p2 ON p2.source = p.source AND p2.industry = p.industry
       AND p2.month_end = last_day(date_trunc('month', p.month_end) - INTERVAL 2 MONTH)
), z AS (
  SELECT *,
    CASE WHEN yoy IS NULL THEN NULL
         WHEN max(yoy) OVER w = min(yoy) OVER w THEN 0.0
         ELSE (yoy - avg(yoy) OVER w) / stddev_pop(yoy) OVER w END AS z_yoy,
    CASE WHEN accel IS NULL THEN NULL
         WHEN max(accel) OVER w = min(accel) OVER w THEN 0.0
         ELSE (accel - avg(accel) OVER w) / stddev_pop(accel) OVER w END AS z_acc
  FROM meas
  WINDOW w AS (PARTITION BY source, month_end)
), comp AS (
  SELECT source, industry, month_end, published_date, yoy, accel, z_yoy, coalesce(z_acc, 0.0) AS z_accel,
         z_yoy + coalesce(z_acc, 0.0) AS composite
  FROM z WHERE yoy IS NOT NULL
), cur AS (
  SELECT ticker, name, sector, state
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) AS rn FROM listings)
  WHERE rn = 1
), rows AS (
  SELECT m.industry, m.month_end, m.published_date, 'gst_eway_yoy' AS feature_name, m.yoy AS value
  FROM meas m WHERE m.source = 'gst'
  UNION ALL
  SELECT m.industry, m.month_end, m.published_date, 'gst_eway_mom_accel', m.accel FROM meas m WHERE m.source = 'gst'
  UNION ALL
  SELECT c.industry, c.month_end, c.published_date, 'gst_eway_composite', c.composite FROM comp c WHERE c.source = 'gst'
)
SELECT cur.ticker, r.month_end AS feature_date, r.feature_name, r.value, r.published_date,
       DATE '2025-01-01' AS as_of_date, 'gst' AS source, 'v1' AS source_version
FROM rows r JOIN cur ON cur.sector = r.industry
WHERE r.value IS NOT NULL AND r.published_date IS NOT NULL
  AND r.month_end BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
