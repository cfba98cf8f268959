-- Exact median of trusted temperatures per year, NaN sorting last.
WITH ranked AS (
  SELECT year, temperature,
         row_number() OVER (PARTITION BY year ORDER BY temperature) AS pos,
         count(*) OVER (PARTITION BY year) AS n
  FROM station_readings
  WHERE quality >= 0.95 AND year IS NOT NULL AND temperature IS NOT NULL
)
SELECT year, avg(temperature) AS median
FROM ranked
WHERE pos IN ((n + 1) // 2, (n + 2) // 2)
GROUP BY year
