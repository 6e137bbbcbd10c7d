-- Error of first-delivered against final temperatures per city and reporting day.
WITH r AS (SELECT city, date AT TIME ZONE 'UTC' AS date, ingested_at, temperature_2m AS t
           FROM weather_raw WHERE city IS NOT NULL AND date IS NOT NULL AND temperature_2m IS NOT NULL
             AND NOT isnan(temperature_2m)),
k AS (SELECT city, date, min(ingested_at) AS lo, max(ingested_at) AS hi FROM r GROUP BY 1, 2
      HAVING count(DISTINCT ingested_at) > 1),
e AS (SELECT k.city, k.date,
        (SELECT avg(t) FROM r WHERE r.city = k.city AND r.date = k.date AND r.ingested_at = k.hi)
        - (SELECT avg(t) FROM r WHERE r.city = k.city AND r.date = k.date AND r.ingested_at = k.lo) AS d
      FROM k)
SELECT city, CAST(date + INTERVAL 8 HOUR AS DATE) AS day, CAST(count(*) AS BIGINT) AS hours, avg(abs(d)) AS mae,
  max(abs(d)) AS max_abs_error, avg(d) AS bias
FROM e GROUP BY 1, 2
