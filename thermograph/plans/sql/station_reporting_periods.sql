-- Runs of consecutive reporting years: a run starts where the year before is silent.
WITH years AS (
  SELECT station_id, year, count(*) AS n
  FROM station_readings
  WHERE station_id IS NOT NULL AND year IS NOT NULL AND temperature IS NOT NULL
  GROUP BY station_id, year
), starts AS (
  SELECT station_id, year AS first_year,
         lead(year) OVER (PARTITION BY station_id ORDER BY year) AS next_start
  FROM years AS y
  WHERE NOT EXISTS (SELECT 1 FROM years AS b WHERE b.station_id = y.station_id AND b.year = y.year - 1)
), periods AS (
  SELECT s.station_id, s.first_year, max(y.year) AS last_year, sum(y.n)::BIGINT AS readings
  FROM starts AS s JOIN years AS y ON y.station_id = s.station_id AND y.year >= s.first_year
       AND (s.next_start IS NULL OR y.year < s.next_start)
  GROUP BY s.station_id, s.first_year
)
SELECT station_id, first_year, last_year, readings,
       first_year - 1 - (SELECT max(b.last_year) FROM periods AS b
                         WHERE b.station_id = p.station_id AND b.last_year < p.first_year) AS silent_years
FROM periods AS p
