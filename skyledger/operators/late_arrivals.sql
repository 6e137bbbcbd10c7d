-- Per batch and city: rows delivered more than 48 hours after their hour, and the worst lag.
WITH l AS (SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at, city,
             (epoch_us(ingested_at) - epoch_us(date)) / 3600000000.0 AS lag
           FROM weather_raw WHERE city IS NOT NULL AND date IS NOT NULL)
SELECT ingested_at, city, CAST(count(*) AS BIGINT) AS late_rows, max(lag) AS max_lag_hours
FROM l WHERE lag > 48 GROUP BY 1, 2
