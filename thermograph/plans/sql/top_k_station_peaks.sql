-- Ten highest trusted station peaks per year, ties kept, with rank.
WITH peaks AS (
  SELECT year, station_id, max(temperature) AS peak
  FROM station_readings
  WHERE quality >= 0.95 AND year IS NOT NULL AND temperature IS NOT NULL
  GROUP BY year, station_id
)
SELECT p.year, p.station_id, p.peak,
       CAST(1 + (SELECT count(*) FROM peaks AS q WHERE q.year = p.year AND q.peak > p.peak) AS INTEGER) AS rank
FROM peaks AS p
WHERE 1 + (SELECT count(*) FROM peaks AS q WHERE q.year = p.year AND q.peak > p.peak) <= 10
