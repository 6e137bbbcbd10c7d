-- One check's result per raw batch, taken from the five-check report.
SELECT ingested_at, batch_day, rows_checked, issues_found, status, details
FROM (:report) WHERE stage = ':stage'
