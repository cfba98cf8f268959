-- Stations at each year's highest temperature, in year then station order.
SELECT DISTINCT r.year, r.station_id, r.temperature
FROM station_readings AS r
WHERE r.year IS NOT NULL
  AND r.temperature = (SELECT max(s.temperature) FROM station_readings AS s
                       WHERE s.year = r.year)
ORDER BY r.year, r.station_id NULLS FIRST
