-- Stations with a reading equal to their year's lowest temperature.
SELECT DISTINCT r.year, r.station_id, r.temperature
FROM station_readings AS r
WHERE r.year IS NOT NULL
  AND r.temperature = (SELECT min(s.temperature) FROM station_readings AS s
                       WHERE s.year = r.year)
