-- Every reading with its year's coldest station and temperature.
WITH lows AS (
  SELECT y.year, y.t AS coldest_temp,
         (SELECT min(s.station_id) FROM station_readings AS s
          WHERE s.year IS NOT DISTINCT FROM y.year AND s.temperature = y.t) AS coldest_station_id
  FROM (SELECT year, min(temperature) AS t FROM station_readings GROUP BY year) AS y
)
SELECT r.station_id, r.year, r.temperature, r.quality, lows.coldest_station_id, lows.coldest_temp
FROM station_readings AS r
LEFT JOIN lows ON r.year IS NOT DISTINCT FROM lows.year
