-- Current power silver from 2024-01-01 minus 430 days to 2024-06-30.
SELECT source, observation_date, entity, metric, value, unit, published_date, bronze_uri
FROM (
  SELECT source, observation_date,
         coalesce(dimensions['state'], dimensions['industry']) AS entity, dimensions['metric'] AS metric,
         arg_max(value, (ingested_at, value, bronze_uri)) AS value,
         arg_min(unit, (ingested_at, value, bronze_uri)) AS unit,
         arg_max(published_date, (ingested_at, value, bronze_uri)) AS published_date,
         arg_max(bronze_uri, (ingested_at, value, bronze_uri)) AS bronze_uri
  FROM observations GROUP BY ALL
)
WHERE source = 'posoco' AND observation_date BETWEEN DATE '2024-01-01' - 430 AND DATE '2024-06-30'
