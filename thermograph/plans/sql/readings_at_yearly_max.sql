-- Readings equal to their year's maximum, repeats kept.
SELECT r.station_id, r.year, r.temperature, r.quality
FROM station_readings AS r
WHERE r.year IS NOT NULL
  AND r.temperature = (SELECT max(s.temperature) FROM station_readings AS s
                       WHERE s.year = r.year)
