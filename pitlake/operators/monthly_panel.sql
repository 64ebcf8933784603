-- Monthly industry totals: per-date sums, the latest sum of each month, dated at month end.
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
)
SELECT * FROM panel
