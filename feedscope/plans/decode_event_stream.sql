-- One row per data line of each capture, with the event type set by the latest earlier event line.
WITH trimmed AS (
  SELECT source, capture, line_no,
         regexp_replace(line,
           '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS t
  FROM sse_lines
), marked AS (
  SELECT source, capture, line_no, t,
         CASE WHEN starts_with(t, 'event:') THEN
           regexp_replace(substr(t, 7),
             '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
             '', 'g') END AS ev
  FROM trimmed
), carried AS (
  SELECT *, last_value(ev IGNORE NULLS) OVER (
              PARTITION BY capture ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_type
  FROM marked
)
SELECT source, capture, line_no, event_type, substr(t, 6) AS payload
FROM carried WHERE starts_with(t, 'data:')
