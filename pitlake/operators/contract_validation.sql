-- Every observation write, accepted or rejected with the first failing check.
WITH o AS (
  SELECT *, dimensions['state'] AS st, dimensions['industry'] AS ind, dimensions['metric'] AS met
  FROM observations
)
SELECT source, observation_date, coalesce(st, ind) AS entity, met AS metric, value, bronze_uri, ingested_at,
       reason IS NULL AS accepted, reason
FROM (
  SELECT *, CASE
      WHEN source IS NULL OR observation_date IS NULL OR published_date IS NULL OR value IS NULL
           OR unit IS NULL OR bronze_uri IS NULL THEN 'missing_field'
      WHEN isnan(value) OR isinf(value) THEN 'bad_value'
      WHEN dimensions IS NULL OR met IS NULL OR met = ''
           OR (st IS NULL) = (ind IS NULL) OR coalesce(st, ind) = '' THEN 'bad_dimensions'
    END AS reason
  FROM o
)
