-- Hours per heat, rain and wind class for each city and reporting month.
WITH r AS (SELECT city, CAST(date_trunc('month', CAST((date AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE)) AS DATE) AS month,
             heat_category, rain_category, wind_category
           FROM weather_cleaned WHERE city IS NOT NULL AND date IS NOT NULL)
SELECT city, month, 'heat' AS kind, heat_category AS label, CAST(count(*) AS BIGINT) AS hours FROM r GROUP BY 1, 2, 4
UNION ALL SELECT city, month, 'rain', rain_category, CAST(count(*) AS BIGINT) FROM r GROUP BY 1, 2, 4
UNION ALL SELECT city, month, 'wind', wind_category, CAST(count(*) AS BIGINT) FROM r GROUP BY 1, 2, 4
