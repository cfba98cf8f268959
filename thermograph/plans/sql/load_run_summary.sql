-- Per stored load: file, documents, insert times and latest flag.
SELECT d.load_run, min(d.source_file) AS source_file, count(*) AS documents,
       min(d.loaded_at) AS first_loaded_at, max(d.loaded_at) AS last_loaded_at,
       d.load_run = (SELECT max(e.load_run) FROM sensor_documents AS e
                     WHERE e.source_file = min(d.source_file)) AS is_latest
FROM sensor_documents AS d
GROUP BY d.load_run
