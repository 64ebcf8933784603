-- Page text: tags and two entities become spaces, white space runs collapse to one space.
SELECT page_id, month, kind,
       regexp_replace(regexp_replace(regexp_replace(html, '<[^>]*>', ' ', 'g'), '&nbsp;|&amp;', ' ', 'g'),
                      '[\t\n\x0B\f\r\x{85}\pZ]+', ' ', 'g') AS text
FROM release_pages
