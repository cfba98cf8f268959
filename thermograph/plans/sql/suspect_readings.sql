-- Readings far from the median of their own station, or not finite.
WITH finite AS (
  SELECT station_id, temperature FROM station_readings
  WHERE station_id IS NOT NULL AND isfinite(temperature)
), medians AS (
  SELECT station_id, median(temperature) AS station_median FROM finite GROUP BY station_id
), spreads AS (
  SELECT f.station_id, any_value(m.station_median) AS station_median,
         greatest(median(abs(f.temperature - m.station_median)), 1.0) AS station_spread
  FROM finite f JOIN medians m USING (station_id) GROUP BY f.station_id
)
SELECT r.station_id, r.year, r.temperature, r.quality, s.station_median, s.station_spread
FROM station_readings r LEFT JOIN spreads s USING (station_id)
WHERE r.station_id IS NOT NULL AND r.temperature IS NOT NULL
  AND (NOT isfinite(r.temperature) OR abs(r.temperature - s.station_median) > 5 * 1.4826 * s.station_spread)
