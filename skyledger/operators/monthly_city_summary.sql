-- Per city and calendar month, summarised from the latest daily rows.
SELECT city, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS BIGINT) AS days,
  avg(avg_temperature) AS mean_avg_temperature, min(min_temperature) AS min_temperature,
  max(max_temperature) AS max_temperature, sum(total_precipitation) AS total_precipitation,
  CAST(coalesce(sum(extreme_weather_hours), 0) AS BIGINT) AS extreme_weather_hours,
  CAST(coalesce(sum(hours_of_data), 0) AS BIGINT) AS hours_of_data
FROM (:latest) GROUP BY 1, 2
