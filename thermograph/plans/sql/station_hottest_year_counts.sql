-- Per station: years holding the yearly maximum, first and last.
WITH kept AS (
  SELECT * FROM station_readings
  WHERE year IS NOT NULL AND temperature IS NOT NULL AND station_id IS NOT NULL
), held AS (
  SELECT DISTINCT k.station_id, k.year FROM kept AS k
  WHERE k.temperature = (SELECT max(s.temperature) FROM kept AS s WHERE s.year = k.year)
)
SELECT station_id, count(*) AS years, min(year) AS first_year, max(year) AS last_year
FROM held GROUP BY station_id
