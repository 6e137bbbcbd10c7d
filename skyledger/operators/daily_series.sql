-- Daily series: per city and day, the latest load's values averaged over tied rows.
SELECT city, day, avg(avg_temperature) AS avg_temperature, avg(max_temperature) AS max_temperature,
  avg(total_precipitation) AS total_precipitation
FROM (:latest) GROUP BY city, day
