-- One copy of each distinct reading.
SELECT DISTINCT station_id, year, temperature, quality FROM station_readings
