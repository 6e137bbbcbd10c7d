-- Cleaned rows rebuilt from all stored raw rows of the request's days that the raw layer holds.
WITH win AS (SELECT start_day, end_day FROM (:window) WHERE valid AND request_id = (:request)),
days AS (SELECT CAST(unnest(generate_series(start_day, end_day, INTERVAL 1 DAY)) AS DATE) AS day FROM win)
SELECT * FROM (:enrich) WHERE batch_day IN (SELECT day FROM days)
