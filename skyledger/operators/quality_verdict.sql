-- Passed, total and healthy per raw batch from the five-check report.
SELECT ingested_at, max(batch_day) AS batch_day, CAST(count_if(status = 'PASS') AS BIGINT) AS passed,
  CAST(count(*) AS BIGINT) AS total, count_if(status = 'PASS') = count(*) AS healthy
FROM (:report) GROUP BY ingested_at
