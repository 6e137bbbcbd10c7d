-- Days each valid backfill request processes, by mode and what the layers hold.
WITH w AS (:window),
d AS (SELECT request_id, mode, CAST(unnest(generate_series(start_day, end_day, INTERVAL 1 DAY)) AS DATE) AS day
      FROM w WHERE valid),
f AS (SELECT request_id, day, mode,
        day IN (SELECT batch_day FROM weather_raw WHERE batch_day IS NOT NULL) AS in_raw,
        day IN (SELECT day FROM weather_daily WHERE day IS NOT NULL) AS in_daily
      FROM d)
SELECT * FROM f
WHERE mode = 'force' OR (mode = 'missing' AND NOT in_raw) OR (mode = 'rebuild' AND in_raw)
