-- Per day, the cities with the highest maximum temperature, ties kept.
SELECT day, city, max_temperature FROM (
  SELECT *, max(max_temperature) OVER (PARTITION BY day) AS top FROM (:latest) WHERE max_temperature IS NOT NULL
) WHERE max_temperature = top
