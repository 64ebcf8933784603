-- Number of current companies and their sorted tickers.
WITH cur AS (
  SELECT ticker, name, sector, state
  FROM listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) = 1
)
SELECT count(*) AS n_tickers, list_sort(list(ticker)) AS tickers FROM cur
