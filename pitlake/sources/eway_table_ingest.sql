-- Extracted e-way bill tables to per-file sector sums: the PDF header is row 0, a workbook
-- sheet's header is its first row holding a header keyword.
WITH landing AS (
  SELECT uri, period_date, published_date,
         CASE WHEN content[1:4] = '%PDF'::BLOB THEN 'pdf' ELSE 'xlsx' END AS fmt
  FROM report_files
  WHERE source = 'gst' AND (content[1:4] = '%PDF'::BLOB OR content[1:4] = '\x50\x4B\x03\x04'::BLOB)
  QUALIFY row_number() OVER (PARTITION BY uri ORDER BY fetched_at DESC, file_id DESC) = 1
), cells AS (
  SELECT DISTINCT uri, table_no, row_no, cells FROM cell_rows WHERE uri IN (SELECT uri FROM landing)
), hrow AS (
  SELECT c.uri, c.table_no,
         CASE WHEN any_value(l.fmt) = 'pdf' THEN 0
              ELSE min(CASE WHEN len(list_filter(c.cells, lambda x: contains(lower(x), 'commodity') OR contains(lower(x), 'hsn') OR contains(lower(x), 'description'))) > 0
                            THEN c.row_no END) END AS hr
  FROM cells c JOIN landing l USING (uri) GROUP BY c.uri, c.table_no
), hdr AS (
  SELECT h.uri, h.table_no, h.hr, list_transform(c.cells, lambda x: lower(x)) AS h
  FROM hrow h JOIN cells c ON c.uri = h.uri AND c.table_no = h.table_no AND c.row_no = h.hr
), cols AS (
  SELECT uri, table_no, hr,
    coalesce(list_position(list_transform(h, lambda x: contains(x, 'commodity') OR contains(x, 'hsn') OR contains(x, 'description') OR contains(x, 'goods')), true), 0) AS li,
    coalesce(list_position(list_transform(h, lambda x: contains(x, 'count') OR contains(x, 'no. of') OR contains(x, 'number') OR contains(x, 'ewb')), true), 0) AS i1,
    coalesce(list_position(list_transform(h, lambda x: contains(x, 'value') OR contains(x, 'amount') OR contains(x, 'assessable')), true), 0) AS i2
  FROM hdr
), rows AS (
  SELECT c.uri, c.row_no, c.cells, k.i1, k.i2, l.period_date, l.published_date,
         lower(trim(regexp_replace(coalesce(c.cells[k.li], ''), '[\t\n\x0B\f\r\x{85}\pZ]+', ' ', 'g'))) AS label
  FROM cells c JOIN cols k USING (uri, table_no) JOIN landing l USING (uri)
  WHERE k.li > 0 AND (k.i1 > 0 OR k.i2 > 0) AND c.row_no > k.hr AND len(c.cells) >= k.li
), win AS (
  SELECT r.uri, r.row_no, r.label, arg_max(a.targets, (length(a.alias), -a.ordinal)) AS targets
  FROM rows r JOIN label_aliases a ON a.feed = 'gst' AND a.alias <> '' AND contains(r.label, a.alias)
  WHERE r.label <> ''
  GROUP BY r.uri, r.row_no, r.label
), matched AS (
  SELECT r.*, w.targets[1] AS industry FROM rows r JOIN win w USING (uri, row_no, label)
), metrics AS (
  SELECT m.*, x.metric, x.unit, CASE WHEN x.k = 1 THEN m.i1 ELSE m.i2 END AS idx
  FROM matched m
  CROSS JOIN (VALUES ('eway_count', 'count', 1), ('eway_value_cr', 'INR_cr', 2)) x(metric, unit, k)
), texts AS (
  SELECT *, regexp_replace(replace(replace(CASE WHEN idx > 0 THEN cells[idx] END, ',', ''), '₹', ''), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS txt FROM metrics
)
SELECT uri, industry, metric, sum(CAST(txt AS DOUBLE)) AS value, unit, last_day(period_date) AS observation_date,
       published_date
FROM texts
WHERE regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY uri, industry, metric, unit, period_date, published_date
