-- Stations at each year's trusted stored maximum.
SELECT DISTINCT d.year, d.station_id, d.temperature
FROM sensor_documents AS d
WHERE d.quality >= 0.95
  AND d.temperature = (SELECT max(e.temperature) FROM sensor_documents AS e
                       WHERE e.year = d.year AND e.quality >= 0.95)
