-- 28-calendar-day trailing mean per state on a dense calendar, by inequality join.
WITH cs AS (
  SELECT source, observation_date,
         coalesce(dimensions['state'], dimensions['industry']) AS entity, dimensions['metric'] AS metric,
         arg_max(value, (ingested_at, value, bronze_uri)) AS value,
         arg_max(published_date, (ingested_at, value, bronze_uri)) AS published_date
  FROM observations GROUP BY ALL
), p AS (
  SELECT entity AS state, observation_date, avg(value) AS value
  FROM cs WHERE source = 'posoco' AND metric = 'energy_met_mu' GROUP BY 1, 2
), cal AS (
  SELECT state, CAST(unnest(generate_series(min(observation_date), max(observation_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM p GROUP BY state
), r AS (
  SELECT c.state, c.day, count(p.value) AS n_days, avg(p.value) AS value
  FROM cal c JOIN p ON p.state = c.state AND p.observation_date BETWEEN c.day - 27 AND c.day
  GROUP BY c.state, c.day
)
SELECT state, day, value, CAST(n_days AS INTEGER) AS n_days FROM r WHERE n_days >= 14
