-- Station-hours delivered by two or more batches: versions and temperature spread.
WITH r AS (SELECT city, date AT TIME ZONE 'UTC' AS date, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
             CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS t
           FROM weather_raw WHERE city IS NOT NULL AND date IS NOT NULL)
SELECT city, date, CAST(count(DISTINCT ingested_at) AS BIGINT) AS versions, min(t) AS min_temperature,
  max(t) AS max_temperature, max(t) - min(t) AS spread, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM r GROUP BY 1, 2 HAVING count(DISTINCT ingested_at) >= 2
