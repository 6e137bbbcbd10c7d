-- Runs of consecutive extreme-weather hours per city.
WITH h AS (SELECT city, date AT TIME ZONE 'UTC' AS date,
             max(CASE WHEN is_extreme_weather THEN weather_code END) AS code
           FROM weather_cleaned WHERE city IS NOT NULL AND date IS NOT NULL
           GROUP BY 1, 2 HAVING bool_or(is_extreme_weather)),
g AS (SELECT *, epoch(date) - 3600 * row_number() OVER (PARTITION BY city ORDER BY date) AS grp FROM h)
SELECT city, min(date) AS start, max(date) AS "end", CAST(count(*) AS BIGINT) AS hours, max(code) AS max_code
FROM g GROUP BY city, grp
