-- Trusted readings: quality at least 0.95, null failing.
SELECT station_id, year, temperature, quality
FROM station_readings
WHERE quality >= 0.95
