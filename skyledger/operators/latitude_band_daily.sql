-- Daily temperature per 10-degree latitude band of the stations.
SELECT CAST(floor(latitude / 10) * 10 AS INTEGER) AS band, day, CAST(count(*) AS BIGINT) AS stations,
  avg(avg_temperature) AS mean_temperature, max(max_temperature) AS max_temperature
FROM (:latest) l JOIN locations ON locations.name = l.city AND locations.latitude IS NOT NULL
GROUP BY 1, 2
