-- Change in month-on-month growth, by self-joins on the two previous months.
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
)
SELECT source, industry, month_end, accel FROM meas WHERE accel IS NOT NULL
