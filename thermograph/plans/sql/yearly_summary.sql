-- Per year: counts, trusted mean, extremes with first stations, trusted max.
SELECT year,
       count(*) AS readings,
       count(*) FILTER (WHERE quality >= 0.95) AS trusted_readings,
       avg(temperature) FILTER (WHERE quality >= 0.95) AS avg_temp,
       max(temperature) AS max_temp,
       first(station_id ORDER BY temperature DESC, station_id NULLS LAST) AS max_station_id,
       min(temperature) AS min_temp,
       first(station_id ORDER BY temperature ASC, station_id NULLS LAST) AS min_station_id,
       max(temperature) FILTER (WHERE quality >= 0.95) AS trusted_max_temp
FROM station_readings
WHERE year IS NOT NULL AND temperature IS NOT NULL
GROUP BY year
ORDER BY year
