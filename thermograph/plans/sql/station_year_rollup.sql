-- Per (year, station): reading counts, trusted counts and sum, extremes.
SELECT year, station_id,
       count(*) AS rows,
       count(temperature) AS temps,
       count(*) FILTER (WHERE quality >= 0.95) AS trusted_rows,
       count(temperature) FILTER (WHERE quality >= 0.95) AS trusted_temps,
       sum(temperature) FILTER (WHERE quality >= 0.95) AS trusted_sum,
       max(temperature) AS max_temp,
       min(temperature) AS min_temp,
       max(temperature) FILTER (WHERE quality >= 0.95) AS trusted_max
FROM station_readings
GROUP BY year, station_id
