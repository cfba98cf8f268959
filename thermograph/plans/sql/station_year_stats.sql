-- Per station and year: counts, trusted count, mean and extremes.
SELECT station_id, year,
       count(temperature) AS readings,
       count(temperature) FILTER (WHERE quality >= 0.95) AS trusted_readings,
       avg(temperature) AS avg_temp,
       max(temperature) AS max_temp,
       min(temperature) AS min_temp
FROM station_readings
GROUP BY station_id, year
