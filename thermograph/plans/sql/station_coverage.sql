-- Per station: readings and span of years.
SELECT station_id, count(*) AS readings, count(DISTINCT year) AS years,
       min(year) AS first_year, max(year) AS last_year
FROM station_readings
WHERE station_id IS NOT NULL
GROUP BY station_id
