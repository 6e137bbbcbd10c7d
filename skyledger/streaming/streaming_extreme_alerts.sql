-- One alert per city and hour with an extreme code: first delivery, worst code in it.
WITH x AS (SELECT city, date AT TIME ZONE 'UTC' AS date, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
             CAST(trunc(weather_code) AS INTEGER) AS code
           FROM weather_raw
           WHERE city IS NOT NULL AND date IS NOT NULL AND NOT isnan(weather_code)
             AND trunc(weather_code) IN (75, 76, 77, 85, 86, 95, 96, 97, 98, 99)),
f AS (SELECT city, date, min(ingested_at) AS first_seen FROM x GROUP BY 1, 2)
SELECT f.city, f.date, f.first_seen, max(x.code) AS weather_code
FROM f JOIN x ON x.city = f.city AND x.date = f.date AND x.ingested_at = f.first_seen
GROUP BY 1, 2, 3
