-- Files that hold more than half of an earlier file's distinct texts.
WITH texts AS (
  SELECT DISTINCT file_name, regexp_replace(line, '\r$', '') AS text
  FROM reading_lines
  WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')
), files AS (
  SELECT l.file_name, min(l.received_at) AS received_at,
         (SELECT count(*) FROM texts AS t WHERE t.file_name = l.file_name) AS n
  FROM reading_lines AS l GROUP BY l.file_name
), pairs AS (
  SELECT b.file_name, a.file_name AS earlier_file, count(*) AS shared
  FROM texts AS a JOIN texts AS b ON a.text = b.text AND a.file_name <> b.file_name
  GROUP BY b.file_name, a.file_name
), ranked AS (
  SELECT p.*, f.n, e.n AS earlier_n,
         row_number() OVER (PARTITION BY p.file_name
                            ORDER BY p.shared DESC, e.received_at, e.file_name) AS place
  FROM pairs AS p
  JOIN files AS f ON f.file_name = p.file_name
  JOIN files AS e ON e.file_name = p.earlier_file
  WHERE 2 * p.shared > e.n
    AND (e.received_at < f.received_at
         OR (e.received_at = f.received_at AND e.file_name < f.file_name))
)
SELECT file_name, earlier_file, shared AS shared_lines, n - shared AS added_lines,
       earlier_n - shared AS dropped_lines
FROM ranked WHERE place = 1
