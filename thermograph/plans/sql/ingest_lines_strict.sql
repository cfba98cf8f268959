-- Strict load: lines of files without a bad non-blank line.
WITH stripped AS (
  SELECT file_name, line_no, received_at, line,
         regexp_replace(line, '\r$', '') AS body
  FROM reading_lines
), fields AS (
  SELECT *, string_split(body, chr(9)) AS f
  FROM stripped
  WHERE NOT regexp_full_match(body, '[ \t\n\x0B\f\r]*')
), cleaned AS (
  SELECT *, len(f) AS n_fields,
         regexp_replace(regexp_replace(f[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^"(.*)"$', '\1', 's') AS c1,
         regexp_replace(regexp_replace(f[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^"(.*)"$', '\1', 's') AS c2,
         regexp_replace(regexp_replace(f[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^"(.*)"$', '\1', 's') AS c3,
         regexp_replace(regexp_replace(f[4], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^"(.*)"$', '\1', 's') AS c4
  FROM fields
), parsed AS (
  SELECT file_name, line_no, received_at, line, n_fields,
         CASE WHEN regexp_full_match(c1, '[+-]?[0-9]+') THEN TRY_CAST(c1 AS BIGINT) END AS station_id,
         CASE WHEN regexp_full_match(c2, '[+-]?[0-9]+') THEN TRY_CAST(c2 AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(c3, '(?i)[+-]?(nan|infinity)') THEN (CASE WHEN lower(c3) LIKE '%nan%' THEN 'NaN'::DOUBLE WHEN c3 LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END)
              WHEN regexp_full_match(c3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(c3 AS DOUBLE)) THEN TRY_CAST(c3 AS DOUBLE) END AS temperature,
         CASE WHEN regexp_full_match(c4, '(?i)[+-]?(nan|infinity)') THEN (CASE WHEN lower(c4) LIKE '%nan%' THEN 'NaN'::DOUBLE WHEN c4 LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END)
              WHEN regexp_full_match(c4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(c4 AS DOUBLE)) THEN TRY_CAST(c4 AS DOUBLE) END AS quality,
         CASE WHEN c1 <> '' THEN c1 END AS text_station_id
  FROM cleaned
)
SELECT p.file_name, p.line_no, p.station_id, p.year, p.temperature, p.quality
FROM parsed AS p
WHERE NOT EXISTS (SELECT 1 FROM parsed AS b WHERE b.file_name = p.file_name
                  AND (b.station_id IS NULL OR b.year IS NULL OR b.temperature IS NULL OR b.quality IS NULL))
