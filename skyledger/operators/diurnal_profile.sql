-- Mean temperature and humidity per city by UTC+8 hour of day.
SELECT city, CAST(hour((date AT TIME ZONE 'UTC') + INTERVAL 8 HOUR) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS rows,
  avg(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END) AS mean_temperature,
  avg(CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END) AS mean_humidity
FROM weather_cleaned WHERE city IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
