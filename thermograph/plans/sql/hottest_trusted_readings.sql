-- Trusted readings at the year's trusted maximum, once per station and quality.
SELECT DISTINCT r.year, r.station_id, r.temperature, r.quality
FROM station_readings AS r
WHERE r.quality >= 0.95 AND r.year IS NOT NULL
  AND r.temperature = (SELECT max(s.temperature) FROM station_readings AS s
                       WHERE s.year = r.year AND s.quality >= 0.95)
