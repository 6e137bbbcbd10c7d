-- Per raw batch: size, stations, hours covered and delivery kind.
SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at, max(batch_day) AS batch_day, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT city) AS BIGINT) AS cities, min(date) AT TIME ZONE 'UTC' AS first_date,
  max(date) AT TIME ZONE 'UTC' AS last_date,
  CASE WHEN ingested_at AT TIME ZONE 'UTC' = CAST(max(batch_day) AS TIMESTAMP) - INTERVAL 8 HOUR THEN 'backfill'
       WHEN ingested_at AT TIME ZONE 'UTC' >= CAST(max(batch_day) AS TIMESTAMP) + INTERVAL 5 DAY THEN 'late'
       ELSE 'scheduled' END AS delivery
FROM weather_raw GROUP BY ingested_at
