-- Silences of stations: no temperature for more than 30 days although uploads went on.
WITH fields AS (
  SELECT received_at, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM reading_lines
), cleaned AS (
  SELECT received_at,
         regexp_replace(regexp_replace(f[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^"(.*)"$', '\1', 's') AS c1,
         regexp_replace(regexp_replace(f[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^"(.*)"$', '\1', 's') AS c3
  FROM fields
), reports AS (
  SELECT DISTINCT TRY_CAST(c1 AS BIGINT) AS station_id, received_at
  FROM cleaned
  WHERE regexp_full_match(c1, '[+-]?[0-9]+') AND TRY_CAST(c1 AS BIGINT) IS NOT NULL
    AND (regexp_full_match(c3, '(?i)[+-]?(nan|infinity)')
         OR (regexp_full_match(c3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(c3 AS DOUBLE))))
), spans AS (
  SELECT station_id, received_at AS last_report, received_at + INTERVAL 720 HOURS AS due,
         lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS resumed_at
  FROM reports
), arrivals AS (
  SELECT DISTINCT received_at AS noticed_at FROM reading_lines
)
SELECT station_id, last_report, noticed_at, resumed_at
FROM spans ASOF JOIN arrivals ON spans.due < arrivals.noticed_at
WHERE resumed_at IS NULL OR noticed_at < resumed_at
