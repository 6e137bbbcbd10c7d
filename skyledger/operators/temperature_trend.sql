-- Daily mean, minimum and maximum temperature per city, ordered by city and day.
SELECT city, day, avg_temperature, min_temperature, max_temperature FROM (:latest) ORDER BY city, day
