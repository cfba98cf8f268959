-- Readings with another number of copies than in the file's previous load.
WITH loads AS (
  SELECT source_file, load_run, lag(load_run) OVER (PARTITION BY source_file ORDER BY load_run) AS previous_run
  FROM (SELECT DISTINCT source_file, load_run FROM sensor_documents)
), copies AS (
  SELECT source_file, load_run, station_id, year, temperature + 0.0 AS temperature, quality + 0.0 AS quality, count(*) AS n
  FROM sensor_documents GROUP BY ALL
), before AS (
  SELECT l.source_file, l.load_run, c.station_id, c.year, c.temperature, c.quality, c.n
  FROM loads AS l JOIN copies AS c ON c.source_file = l.source_file AND c.load_run = l.previous_run
), now AS (
  SELECT c.* FROM copies AS c JOIN loads AS l USING (source_file, load_run) WHERE l.previous_run IS NOT NULL
)
SELECT source_file, load_run, station_id, year, temperature, quality,
       coalesce(b.n, 0) AS copies_before, coalesce(a.n, 0) AS copies_now
FROM before AS b FULL JOIN now AS a USING (source_file, load_run, station_id, year, temperature, quality)
WHERE coalesce(b.n, 0) <> coalesce(a.n, 0)
