-- Five check results per raw batch (rows sharing ingested_at), with the check log's messages.
SELECT bkey AS ingested_at, batch_day, stage, status, rows_checked, issues_found, details FROM (:checks)
