-- Highest trusted temperature per year and station.
SELECT year, station_id, max(temperature) AS peak
FROM station_readings
WHERE quality >= 0.95
GROUP BY year, station_id
