-- Per year, first and last stored document in temperature order.
SELECT year,
       first(station_id ORDER BY temperature DESC, station_id) AS max_station_id,
       max(temperature) AS max_temp,
       first(station_id ORDER BY temperature ASC, station_id) AS min_station_id,
       min(temperature) AS min_temp
FROM sensor_documents
GROUP BY year
ORDER BY year
