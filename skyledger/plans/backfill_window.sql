-- Each backfill request resolved to a window and mode, or marked invalid.
WITH r AS (
  SELECT request_id, force, skip_bronze,
    CASE WHEN last_days IS NOT NULL THEN (CASE WHEN last_days >= 1 THEN today - last_days END)
         ELSE start_day END AS s,
    CASE WHEN last_days IS NOT NULL THEN (CASE WHEN last_days >= 1 THEN today - 1 END)
         WHEN start_day IS NOT NULL THEN coalesce(end_day, today - 1) END AS e
  FROM backfill_requests
)
SELECT request_id, CASE WHEN s <= e THEN CAST(s AS DATE) END AS start_day, CASE WHEN s <= e THEN CAST(e AS DATE) END AS end_day,
  coalesce(s <= e, false) AS valid,
  CASE WHEN skip_bronze THEN 'rebuild' WHEN force THEN 'force' ELSE 'missing' END AS mode
FROM r
