-- Signal table built from stored feature writes: latest score and creation time, first model version.
WITH s AS (
  SELECT ticker, feature_date AS signal_date, feature_name AS signal_name, published_date,
         value AS score, source_version AS model_version, ingested_at AS created_at
  FROM feature_vintages
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY ticker, signal_date, signal_name, published_date
                            ORDER BY created_at DESC, score DESC) AS rn_last,
         row_number() OVER (PARTITION BY ticker, signal_date, signal_name, published_date
                            ORDER BY created_at ASC, score ASC) AS rn_first
  FROM s
)
SELECT l.ticker, l.signal_date, l.signal_name, l.published_date, l.score, f.model_version, l.created_at
FROM ranked l JOIN ranked f USING (ticker, signal_date, signal_name, published_date)
WHERE l.rn_last = 1 AND f.rn_first = 1
