-- Stations at each year's stored maximum and minimum, tagged by side.
SELECT DISTINCT 'max' AS side, d.year, d.station_id, d.temperature
FROM sensor_documents AS d
WHERE d.temperature = (SELECT max(e.temperature) FROM sensor_documents AS e WHERE e.year = d.year)
UNION ALL
SELECT DISTINCT 'min' AS side, d.year, d.station_id, d.temperature
FROM sensor_documents AS d
WHERE d.temperature = (SELECT min(e.temperature) FROM sensor_documents AS e WHERE e.year = d.year)
