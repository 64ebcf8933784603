-- Rows and newest observation date per source of current silver.
WITH cs AS (
  SELECT source, observation_date, dimensions['state'] AS s, dimensions['industry'] AS i, dimensions['metric'] AS m
  FROM observations GROUP BY ALL
)
SELECT source, count(*) AS n_rows, max(observation_date) AS latest_observation FROM cs GROUP BY source
