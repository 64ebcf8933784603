-- Sorted tickers per state and per sector of the current listings.
WITH cur AS (
  SELECT ticker, name, sector, state
  FROM listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) = 1
)
SELECT 'state' AS kind, state AS basket, list_sort(list(DISTINCT ticker)) AS tickers
FROM cur WHERE state IS NOT NULL AND state <> '' GROUP BY state
UNION ALL
SELECT 'sector', sector, list_sort(list(DISTINCT ticker)) FROM cur WHERE sector IS NOT NULL AND sector <> '' GROUP BY sector
