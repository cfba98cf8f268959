-- One hottest and one coldest station per year, ties to the smallest id.
SELECT year,
       first(station_id ORDER BY temperature DESC, station_id NULLS LAST) AS max_station_id,
       max(temperature) AS max_temp,
       first(station_id ORDER BY temperature ASC, station_id NULLS LAST) AS min_station_id,
       min(temperature) AS min_temp
FROM station_readings
WHERE year IS NOT NULL AND temperature IS NOT NULL
GROUP BY year
ORDER BY year
