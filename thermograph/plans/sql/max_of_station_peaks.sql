-- Highest of the stations' trusted yearly peaks.
SELECT year, max(peak) AS max_peak
FROM (SELECT year, station_id, max(temperature) AS peak
      FROM station_readings WHERE quality >= 0.95
      GROUP BY year, station_id) AS peaks
GROUP BY year
