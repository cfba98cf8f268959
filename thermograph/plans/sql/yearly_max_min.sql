-- Highest and lowest temperature per year value.
SELECT year, max(temperature) AS max_temp, min(temperature) AS min_temp
FROM station_readings
GROUP BY year
