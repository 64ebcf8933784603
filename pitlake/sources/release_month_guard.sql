-- Release pages that say "during <Month>[,] <Year>" for their own month.
WITH t AS (
  SELECT page_id, month, document_id,
         regexp_replace(regexp_replace(regexp_replace(html, '<[^>]*>', ' ', 'g'), '&nbsp;|&amp;', ' ', 'g'),
                        '[\t\n\x0B\f\r\x{85}\pZ]+', ' ', 'g') AS text
  FROM release_pages WHERE kind = 'release'
)
SELECT page_id, month, document_id,
       regexp_matches(text, '(?i)during\s+' || strftime(month, '%B') || ',?\s+' || strftime(month, '%Y') || '\b') AS kept
FROM t
