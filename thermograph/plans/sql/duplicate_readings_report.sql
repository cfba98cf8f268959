-- Readings occurring more than once, with their copies.
SELECT station_id, year, temperature, quality, count(*) AS copies
FROM station_readings
GROUP BY station_id, year, temperature, quality
HAVING count(*) >= 2
