-- MD5 key of each observation key from source, ISO date and key-sorted compact JSON dimensions.
WITH k AS (
  SELECT source, observation_date, list_sort(map_entries(dimensions)) AS dims, count(*) AS n_writes
  FROM observations GROUP BY ALL
)
SELECT source, observation_date,
       coalesce(map_from_entries(dims)['state'], map_from_entries(dims)['industry']) AS entity,
       map_from_entries(dims)['metric'] AS metric,
       md5(source || '|' || strftime(observation_date, '%Y-%m-%d') || '|{' ||
           array_to_string(list_transform(dims, lambda e: to_json(e.key) || ':' || to_json(e.value)), ',') || '}') AS obs_key,
       n_writes
FROM k
