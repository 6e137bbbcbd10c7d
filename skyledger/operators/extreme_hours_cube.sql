-- Extreme-weather hours by city and month with subtotals and a grand total.
WITH r AS (SELECT city, CAST(date_trunc('month', CAST((date AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE)) AS DATE) AS month,
             is_extreme_weather
           FROM weather_cleaned WHERE city IS NOT NULL AND date IS NOT NULL)
SELECT city, month, CAST(2 - grouping(city) - grouping(month) AS INTEGER) AS level,
  CAST(count_if(is_extreme_weather) AS BIGINT) AS extreme_hours, CAST(count(*) AS BIGINT) AS hours
FROM r GROUP BY CUBE (city, month)
