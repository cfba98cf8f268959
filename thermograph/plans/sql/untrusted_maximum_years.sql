-- Years whose maximum comes only from untrusted readings.
SELECT * FROM (
  SELECT year, max(temperature) AS max_temp,
         max(temperature) FILTER (WHERE quality >= 0.95) AS trusted_max_temp
  FROM station_readings
  WHERE year IS NOT NULL AND temperature IS NOT NULL
  GROUP BY year) AS y
WHERE trusted_max_temp IS NULL OR trusted_max_temp < max_temp
