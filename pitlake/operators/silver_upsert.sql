-- Current silver: per source, date and dimension set, the latest write's value, publication,
-- uri and ingest time; the unit of the earliest write.
WITH w AS (
  SELECT source, observation_date,
         coalesce(dimensions['state'], dimensions['industry']) AS entity,
         dimensions['metric'] AS metric,
         value, unit, published_date, bronze_uri, ingested_at
  FROM observations
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY source, observation_date, entity, metric
                            ORDER BY ingested_at DESC, value DESC, bronze_uri DESC) AS rn_last,
         row_number() OVER (PARTITION BY source, observation_date, entity, metric
                            ORDER BY ingested_at ASC, value ASC, bronze_uri ASC) AS rn_first
  FROM w
)
SELECT l.source, l.observation_date, l.entity, l.metric, l.value, f.unit, l.published_date,
       l.bronze_uri, l.ingested_at
FROM ranked l JOIN ranked f
  ON l.source = f.source AND l.observation_date = f.observation_date
 AND l.entity IS NOT DISTINCT FROM f.entity AND l.metric IS NOT DISTINCT FROM f.metric
WHERE l.rn_last = 1 AND f.rn_first = 1
