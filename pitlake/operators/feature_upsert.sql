-- Feature vintage store: per ticker, date, name and publication date, the latest write's
-- value, as_of_date and ingest time; source and version of the earliest write.
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY ticker, feature_date, feature_name, published_date
                            ORDER BY ingested_at DESC, value DESC, as_of_date DESC) AS rn_last,
         row_number() OVER (PARTITION BY ticker, feature_date, feature_name, published_date
                            ORDER BY ingested_at ASC, value ASC, as_of_date ASC) AS rn_first
  FROM feature_vintages
)
SELECT l.ticker, l.feature_date, l.feature_name, l.value, l.published_date, l.as_of_date,
       f.source, f.source_version, l.ingested_at
FROM ranked l JOIN ranked f USING (ticker, feature_date, feature_name, published_date)
WHERE l.rn_last = 1 AND f.rn_first = 1
