-- Every reading with its year's hottest station and temperature.
WITH tops AS (
  SELECT y.year, y.t AS hottest_temp,
         (SELECT min(s.station_id) FROM station_readings AS s
          WHERE s.year IS NOT DISTINCT FROM y.year AND s.temperature = y.t) AS hottest_station_id
  FROM (SELECT year, max(temperature) AS t FROM station_readings GROUP BY year) AS y
)
SELECT r.station_id, r.year, r.temperature, r.quality, tops.hottest_station_id, tops.hottest_temp
FROM station_readings AS r
LEFT JOIN tops ON r.year IS NOT DISTINCT FROM tops.year
