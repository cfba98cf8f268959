-- Station of every reading in 2010 at exactly 25.0 degrees.
SELECT station_id FROM station_readings WHERE year = 2010 AND temperature = 25.0
