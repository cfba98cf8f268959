-- First twenty rows of the yearly trusted mean in year order.
SELECT year, avg(temperature) AS avg_temp
FROM station_readings
WHERE quality >= 0.95
GROUP BY year
ORDER BY year NULLS FIRST
LIMIT 20
