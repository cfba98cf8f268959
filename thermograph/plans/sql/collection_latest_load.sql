-- Documents of each source file's latest load.
SELECT d.* FROM sensor_documents AS d
WHERE d.load_run = (SELECT max(e.load_run) FROM sensor_documents AS e
                    WHERE e.source_file = d.source_file)
