-- 28-day mean on observed days over the 28-day mean exactly 365 days earlier, minus one.
WITH cs AS (
  SELECT source, observation_date,
         coalesce(dimensions['state'], dimensions['industry']) AS entity, dimensions['metric'] AS metric,
         arg_max(value, (ingested_at, value, bronze_uri)) AS value,
         arg_max(published_date, (ingested_at, value, bronze_uri)) AS published_date
  FROM observations GROUP BY ALL
), p AS (
  SELECT entity AS state, observation_date, avg(value) AS value, max(published_date) AS published_date
  FROM cs WHERE source = 'posoco' AND metric = 'energy_met_mu' GROUP BY 1, 2
), cal AS (
  SELECT state, CAST(unnest(generate_series(min(observation_date), max(observation_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM p GROUP BY state
), r AS (
  SELECT c.state, c.day, count(p.value) AS n, avg(p.value) AS m
  FROM cal c JOIN p ON p.state = c.state AND p.observation_date BETWEEN c.day - 27 AND c.day
  GROUP BY c.state, c.day
  HAVING count(p.value) >= 14
)
SELECT p.state, p.observation_date AS day, now.m / base.m - 1 AS yoy, p.published_date
FROM p
JOIN r now ON now.state = p.state AND now.day = p.observation_date
JOIN r base ON base.state = p.state AND base.day = p.observation_date - 365
WHERE base.m <> 0
