-- Most linked release id per month on stored search pages; ties to the smallest id.
WITH ids AS (
  SELECT month, CAST(unnest(regexp_extract_all(html, 'PRID(?:=|%3[dD])([0-9]+)', 1)) AS BIGINT) AS document_id
  FROM release_pages WHERE kind = 'search'
), votes AS (
  SELECT month, document_id, count(*) AS votes FROM ids GROUP BY ALL
)
SELECT month, document_id, votes FROM votes
QUALIFY row_number() OVER (PARTITION BY month ORDER BY votes DESC, document_id ASC) = 1
