-- Current companies located in Gakaka Pradeshi.
SELECT ticker, name, sector, state
FROM listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) = 1
  AND state = 'Gakaka Pradeshi'
