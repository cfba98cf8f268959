-- Yearly coldest and hottest station over each source file's latest load.
SELECT year,
       first(station_id ORDER BY temperature DESC, station_id) AS max_station_id,
       max(temperature) AS max_temp,
       first(station_id ORDER BY temperature ASC, station_id) AS min_station_id,
       min(temperature) AS min_temp
FROM sensor_documents AS d
WHERE d.load_run = (SELECT max(e.load_run) FROM sensor_documents AS e
                    WHERE e.source_file = d.source_file)
GROUP BY year
ORDER BY year
