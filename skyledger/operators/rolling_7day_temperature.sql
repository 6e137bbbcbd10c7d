-- Seven-calendar-day moving average of the daily mean temperature per city.
SELECT city, day, avg_temperature,
  avg(avg_temperature) OVER w AS rolling_avg, CAST(count(*) OVER w AS BIGINT) AS days_in_window
FROM (:series)
WINDOW w AS (PARTITION BY city ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
