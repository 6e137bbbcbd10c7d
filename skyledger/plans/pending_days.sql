-- Reporting days absent from the daily layer with at least 16 cleaned rows per listed location.
SELECT day FROM weather_cleaned
WHERE day IS NOT NULL AND day NOT IN (SELECT day FROM weather_daily WHERE day IS NOT NULL)
GROUP BY day HAVING count(*) >= (SELECT 16 * count(*) FROM locations)
