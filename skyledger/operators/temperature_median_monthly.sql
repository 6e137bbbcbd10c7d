-- Exact quartiles (linear interpolation) of hourly temperature per city and reporting month.
SELECT city, CAST(date_trunc('month', CAST((date AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE)) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS n, quantile_cont(temperature_2m, 0.25) AS p25, quantile_cont(temperature_2m, 0.5) AS p50,
  quantile_cont(temperature_2m, 0.75) AS p75
FROM weather_cleaned
WHERE city IS NOT NULL AND date IS NOT NULL AND temperature_2m IS NOT NULL AND NOT isnan(temperature_2m)
GROUP BY 1, 2
