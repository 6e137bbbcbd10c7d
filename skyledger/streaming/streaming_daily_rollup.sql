-- Daily summaries of raw rows for closed reporting days: a day is closed once the newest observed
-- hour is at least 24 hours past the day's end (next 00:00 at UTC+8), which is its loaded_at.
SELECT * EXCLUDE (loaded_at), CAST(day + 1 AS TIMESTAMP) - INTERVAL 8 HOUR AS loaded_at
FROM (:rollup)
WHERE CAST(day + 1 AS TIMESTAMP) - INTERVAL 8 HOUR + INTERVAL 24 HOUR
      <= (SELECT max(date) AT TIME ZONE 'UTC' FROM weather_raw)
