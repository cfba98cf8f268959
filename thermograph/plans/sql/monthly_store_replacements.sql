-- Yearly figures after each month's loads replaced what was stored of their files.
WITH loads AS (
  SELECT source_file, load_run, date_trunc('month', min(loaded_at))::DATE AS month
  FROM sensor_documents GROUP BY source_file, load_run
), chosen AS (
  SELECT month, source_file, max(load_run) AS load_run FROM loads GROUP BY month, source_file
), held AS (
  -- Each chosen load is in the store from its month until the file's next one.
  SELECT *, lead(month) OVER (PARTITION BY source_file ORDER BY month) AS until FROM chosen
), readings AS (
  SELECT d.year, d.temperature, d.quality, h.month, h.until
  FROM sensor_documents d JOIN held h USING (source_file, load_run)
), months AS (
  SELECT DISTINCT month AS at FROM chosen
)
SELECT m.at AS month, r.year,
       count(*) FILTER (WHERE r.until = m.at) AS removed,
       count(*) FILTER (WHERE r.month = m.at) AS added,
       count(*) FILTER (WHERE r.until IS NULL OR r.until > m.at) AS stored,
       avg(r.temperature) FILTER (WHERE r.quality >= 0.95 AND (r.until IS NULL OR r.until > m.at)) AS avg_temp,
       max(r.temperature) FILTER (WHERE r.until IS NULL OR r.until > m.at) AS max_temp,
       min(r.temperature) FILTER (WHERE r.until IS NULL OR r.until > m.at) AS min_temp
FROM months m JOIN readings r ON r.month <= m.at AND (r.until IS NULL OR r.until >= m.at)
GROUP BY m.at, r.year
HAVING removed > 0 OR added > 0
