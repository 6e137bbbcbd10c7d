-- The five check rows logged for the latest raw batch.
SELECT TIMESTAMP ':run_ts' AS run_at, stage, status, rows_checked, issues_found, details, batch_day
FROM (:report) WHERE ingested_at = (SELECT max(ingested_at) AT TIME ZONE 'UTC' FROM weather_raw)
