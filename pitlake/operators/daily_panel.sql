-- Daily energy met per state: mean of current silver values per day, latest publication.
WITH cs AS (
  SELECT source, observation_date,
         coalesce(dimensions['state'], dimensions['industry']) AS entity, dimensions['metric'] AS metric,
         arg_max(value, (ingested_at, value, bronze_uri)) AS value,
         arg_max(published_date, (ingested_at, value, bronze_uri)) AS published_date
  FROM observations GROUP BY ALL
)
SELECT entity AS state, observation_date, avg(value) AS value, max(published_date) AS published_date
FROM cs WHERE source = 'posoco' AND metric = 'energy_met_mu'
GROUP BY entity, observation_date
