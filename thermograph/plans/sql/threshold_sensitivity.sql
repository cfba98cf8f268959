-- Yearly trusted mean under three quality thresholds.
SELECT t.min_quality, r.year, count(*) AS readings, avg(r.temperature) AS avg_temp
FROM station_readings AS r
JOIN (VALUES (0.90::DOUBLE), (0.95::DOUBLE), (0.99::DOUBLE)) AS t(min_quality)
  ON r.quality >= t.min_quality
WHERE r.temperature IS NOT NULL
GROUP BY t.min_quality, r.year
