-- Mean trusted temperature per year value, null year first.
SELECT year, avg(temperature) AS avg_temp
FROM station_readings
WHERE quality >= 0.95
GROUP BY year
ORDER BY year NULLS FIRST
