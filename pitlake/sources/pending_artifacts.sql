-- Expected periods with no landed file.
WITH cal AS (
  SELECT s.source, CAST(d AS DATE) AS period_date
  FROM (SELECT DISTINCT source FROM report_files WHERE source IN ('posoco', 'gst', 'railway')) s,
       generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d)
  WHERE s.source = 'posoco' OR day(d) = 1
), cal2 AS (
  SELECT source, period_date,
         CASE source WHEN 'posoco' THEN period_date + 1
                     WHEN 'gst' THEN last_day(period_date) + 12
                     ELSE last_day(period_date) + 3 END AS published_date
  FROM cal
)
SELECT c.source, c.period_date, c.published_date FROM cal2 c
WHERE NOT EXISTS (SELECT 1 FROM report_files r WHERE r.source = c.source AND r.period_date = c.period_date)
