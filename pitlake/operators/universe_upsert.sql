-- Current company list: the listing row with the greatest updated_at per ticker.
SELECT ticker, name, sector, state, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) AS rn FROM listings)
WHERE rn = 1
