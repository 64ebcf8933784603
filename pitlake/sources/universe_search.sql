-- Current companies matching 'steel' in ticker, name, sector or state, ignoring case.
WITH cur AS (
  SELECT ticker, name, sector, state
  FROM listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) = 1
)
SELECT ticker, name, sector, state FROM cur
WHERE contains(lower(coalesce(ticker, '')), 'steel') OR contains(lower(coalesce(name, '')), 'steel')
   OR contains(lower(coalesce(sector, '')), 'steel') OR contains(lower(coalesce(state, '')), 'steel')
