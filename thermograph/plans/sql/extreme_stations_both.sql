-- Stations at each year's highest and lowest temperature, tagged by side.
SELECT DISTINCT 'max' AS side, r.year, r.station_id, r.temperature
FROM station_readings AS r
WHERE r.year IS NOT NULL
  AND r.temperature = (SELECT max(s.temperature) FROM station_readings AS s WHERE s.year = r.year)
UNION ALL
SELECT DISTINCT 'min' AS side, r.year, r.station_id, r.temperature
FROM station_readings AS r
WHERE r.year IS NOT NULL
  AND r.temperature = (SELECT min(s.temperature) FROM station_readings AS s WHERE s.year = r.year)
