-- Per year: the two readings of the trusted-hottest question compared.
WITH t AS (
  SELECT * FROM station_readings
  WHERE quality >= 0.95 AND year IS NOT NULL AND temperature IS NOT NULL
), rows_at AS (
  SELECT DISTINCT a.year, a.station_id, a.quality FROM t AS a
  WHERE a.temperature = (SELECT max(b.temperature) FROM t AS b WHERE b.year = a.year)
), at_max AS (
  SELECT DISTINCT year, station_id FROM rows_at
), peaks AS (
  SELECT year, station_id, max(temperature) AS peak FROM t GROUP BY year, station_id
), peak_top AS (
  SELECT p.year, p.station_id FROM peaks AS p
  WHERE p.peak = (SELECT max(q.peak) FROM peaks AS q WHERE q.year = p.year)
)
SELECT y.year,
       (SELECT count(*) FROM rows_at AS r WHERE r.year = y.year) AS reading_rows,
       (SELECT count(*) FROM at_max AS m WHERE m.year = y.year) AS at_max_stations,
       (SELECT count(*) FROM peak_top AS k WHERE k.year = y.year) AS peak_stations,
       NOT EXISTS (
         (SELECT station_id FROM at_max AS m WHERE m.year = y.year
          EXCEPT SELECT station_id FROM peak_top AS k WHERE k.year = y.year)
         UNION ALL
         (SELECT station_id FROM peak_top AS k WHERE k.year = y.year
          EXCEPT SELECT station_id FROM at_max AS m WHERE m.year = y.year)) AS same
FROM (SELECT DISTINCT year FROM t) AS y
