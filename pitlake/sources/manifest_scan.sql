-- Month to release id from the raw manifest lines; the last kept line of a month wins.
WITH lines AS (
  SELECT line_no, regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS l
  FROM release_manifest
), kept AS (
  SELECT line_no,
         regexp_replace(split_part(l, ',', 1), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS month,
         regexp_replace(split_part(l, ',', 2), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS id
  FROM lines
  WHERE l <> '' AND NOT starts_with(l, '#') AND NOT starts_with(lower(l), 'month') AND contains(l, ',')
), man AS (
  SELECT month, CAST(id AS BIGINT) AS document_id, line_no FROM kept
  WHERE regexp_full_match(id, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY month ORDER BY line_no DESC) = 1
)
SELECT month, document_id, line_no FROM man
