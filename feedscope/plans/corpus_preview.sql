-- The first five cleaned documents with the size of the whole corpus.
WITH cleaned AS (
  SELECT line_no,
         regexp_replace(
           regexp_replace(text, 'https?://[!$-_a-z]+', '', 'g'),
           '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS text
  FROM corpus_lines
)
SELECT line_no, text, (SELECT count(*) FROM cleaned) AS n_docs
FROM cleaned ORDER BY line_no LIMIT 5
