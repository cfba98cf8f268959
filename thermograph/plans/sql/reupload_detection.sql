-- Files whose line texts, in line order, repeat an earlier file exactly.
WITH contents AS (
  SELECT file_name, min(received_at) AS received_at, count(*) AS lines,
         string_agg(line, chr(10) ORDER BY line_no) AS body
  FROM reading_lines
  GROUP BY file_name
), ranked AS (
  SELECT *, first(file_name) OVER (PARTITION BY lines, body ORDER BY received_at, file_name) AS original_file
  FROM contents
)
SELECT file_name, original_file, received_at, lines
FROM ranked
WHERE file_name <> original_file
