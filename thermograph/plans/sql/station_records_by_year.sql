-- Stations that went above or below all of their own earlier years.
WITH counted AS (
  SELECT station_id, year, max(temperature) AS high, min(temperature) AS low
  FROM station_readings
  WHERE quality >= 0.95 AND station_id IS NOT NULL AND year IS NOT NULL
        AND temperature IS NOT NULL AND NOT isnan(temperature)
  GROUP BY station_id, year
), compared AS (
  SELECT n.station_id, n.year, n.high, n.low, max(e.high) AS old_high, min(e.low) AS old_low
  FROM counted AS n LEFT JOIN counted AS e ON e.station_id = n.station_id AND e.year < n.year
  GROUP BY ALL
)
SELECT year, count(old_high) AS stations, count(*) FILTER (WHERE high > old_high) AS record_highs,
       count(*) FILTER (WHERE low < old_low) AS record_lows
FROM compared GROUP BY year ORDER BY year
