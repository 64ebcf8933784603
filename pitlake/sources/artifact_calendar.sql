-- Expected report periods 2022-01-01..2024-12-31 of each feed present, with locator parts.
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
SELECT source, period_date, published_date,
       CASE WHEN source = 'posoco' THEN strftime(period_date, '%d-%m-%Y') END AS ddmmyyyy,
       CASE WHEN source <> 'posoco' THEN strftime(period_date, '%Y%m') END AS yyyymm,
       source || '/dt=' || strftime(period_date, '%Y-%m-%d') || '/' AS bronze_prefix
FROM cal2
