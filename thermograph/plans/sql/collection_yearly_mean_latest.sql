-- Mean trusted temperature per year over each file's latest load.
SELECT d.year, avg(d.temperature) AS avg_temp
FROM sensor_documents AS d
WHERE d.quality >= 0.95
  AND d.load_run = (SELECT max(e.load_run) FROM sensor_documents AS e
                    WHERE e.source_file = d.source_file)
GROUP BY d.year
ORDER BY d.year
