-- Check failures per stage and week (Monday start); repeated log rows count once.
WITH d AS (SELECT DISTINCT * FROM run_audit)
SELECT stage, CAST(date_trunc('week', batch_day) AS DATE) AS week, CAST(count(*) AS BIGINT) AS checks,
  CAST(count_if(status = 'FAIL') AS BIGINT) AS failures, count_if(status = 'FAIL') / count(*) AS failure_rate,
  CAST(sum(issues_found) AS BIGINT) AS issues
FROM d GROUP BY 1, 2
