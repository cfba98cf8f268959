-- Stations whose trusted yearly peak is the year's highest peak.
WITH peaks AS (
  SELECT year, station_id, max(temperature) AS max_temp
  FROM station_readings
  WHERE quality >= 0.95 AND year IS NOT NULL AND temperature IS NOT NULL
  GROUP BY year, station_id
)
SELECT p.year, p.station_id, p.max_temp
FROM peaks AS p
WHERE p.max_temp = (SELECT max(q.max_temp) FROM peaks AS q WHERE q.year = p.year)
