-- Mean trusted temperature per year over every stored document.
SELECT year, avg(temperature) AS avg_temp
FROM sensor_documents
WHERE quality >= 0.95
GROUP BY year
ORDER BY year
