-- Per batch day and check: the latest logged result and how many distinct runs logged it.
WITH a AS (SELECT DISTINCT * FROM run_audit),
l AS (SELECT batch_day, stage, max(run_at) AS run_at, count(DISTINCT run_at) AS runs FROM a GROUP BY 1, 2)
SELECT l.batch_day, l.stage, l.run_at AT TIME ZONE 'UTC' AS run_at, a.status, a.issues_found, a.details,
  CAST(l.runs AS BIGINT) AS runs
FROM l JOIN a ON a.batch_day = l.batch_day AND a.stage = l.stage AND a.run_at = l.run_at
