-- Extracted power tables to state observations dated by their file: row 0 is the header,
-- tables need a state column, a metric column and two or more rows.
WITH landing AS (
  SELECT uri, period_date, published_date FROM report_files
  WHERE source = 'posoco' AND content[1:4] = '%PDF'::BLOB
  QUALIFY row_number() OVER (PARTITION BY uri ORDER BY fetched_at DESC, file_id DESC) = 1
), cells AS (
  SELECT DISTINCT uri, table_no, row_no, cells FROM cell_rows WHERE uri IN (SELECT uri FROM landing)
), tabs AS (
  SELECT uri, table_no, count(*) AS n,
         list_transform(max(CASE WHEN row_no = 0 THEN cells END), lambda x: lower(trim(x))) AS h
  FROM cells GROUP BY uri, table_no
), cols AS (
  SELECT uri, table_no, n,
    coalesce(list_position(list_transform(h, lambda x: contains(x, 'state') OR contains(x, 'states/uts') OR contains(x, 'uts')), true), 0) AS si,
    coalesce(list_position(list_transform(h, lambda x: contains(x, 'energy met') OR contains(x, 'energy')), true), 0) AS ei,
    coalesce(list_position(list_transform(h, lambda x: contains(x, 'peak met') OR contains(x, 'peak demand') OR contains(x, 'max demand')), true), 0) AS pi
  FROM tabs
), alias AS (
  SELECT alias, arg_max(targets[1], ordinal) AS state FROM label_aliases WHERE feed = 'posoco' GROUP BY alias
), rows AS (
  SELECT c.uri, c.table_no, c.row_no, l.period_date, l.published_date, k.ei, k.pi, c.cells,
         trim(regexp_replace(c.cells[k.si], '[\t\n\x0B\f\r\x{85}\pZ]+', ' ', 'g')) AS label
  FROM cells c JOIN cols k USING (uri, table_no) JOIN landing l USING (uri)
  WHERE k.si > 0 AND (k.ei > 0 OR k.pi > 0) AND k.n >= 2 AND c.row_no > 0
), metrics AS (
  SELECT r.uri, r.table_no, r.row_no, r.period_date, r.published_date, r.cells, a.state, m.metric, m.unit,
         CASE WHEN m.k = 1 THEN r.ei ELSE r.pi END AS idx
  FROM rows r JOIN alias a ON a.alias = r.label
  CROSS JOIN (VALUES ('energy_met_mu', 'MU', 1), ('peak_demand_met_mw', 'MW', 2)) m(metric, unit, k)
), texts AS (
  SELECT *, regexp_replace(replace(CASE WHEN idx > 0 THEN cells[idx] END, ',', ''),
                           '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS txt
  FROM metrics
)
SELECT uri, table_no, row_no, state, metric, CAST(txt AS DOUBLE) AS value, unit,
       period_date AS observation_date, published_date
FROM texts
WHERE regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
