-- Per year: readings passing, failing or lacking the quality gate.
SELECT year, count(*) AS readings,
       count(*) FILTER (WHERE quality >= 0.95) AS trusted,
       count(*) FILTER (WHERE quality < 0.95) AS untrusted,
       count(*) FILTER (WHERE quality IS NULL) AS no_quality,
       count(*) FILTER (WHERE quality >= 0.95) / count(*) AS trusted_share
FROM station_readings
WHERE year IS NOT NULL
GROUP BY year
