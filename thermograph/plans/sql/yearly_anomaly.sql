-- Mean deviation of each year's stations from their own 1961-1990 normals.
WITH station_values AS (
  SELECT station_id, year, avg(temperature) AS station_value
  FROM station_readings
  WHERE quality >= 0.95 AND station_id IS NOT NULL AND year IS NOT NULL AND isfinite(temperature)
  GROUP BY station_id, year
), normals AS (
  SELECT station_id, avg(station_value) AS normal
  FROM station_values WHERE year BETWEEN 1961 AND 1990 GROUP BY station_id
)
SELECT year, count(*) AS stations, round(avg(station_value - normal), 8) AS anomaly
FROM station_values JOIN normals USING (station_id)
GROUP BY year ORDER BY year
