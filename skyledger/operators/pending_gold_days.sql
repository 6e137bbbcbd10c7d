-- Reporting days ready to aggregate and absent from the daily layer, ascending.
SELECT day, CAST(count(*) AS BIGINT) AS rows FROM weather_cleaned
WHERE day IS NOT NULL AND day NOT IN (SELECT day FROM weather_daily WHERE day IS NOT NULL)
GROUP BY day HAVING count(*) >= (SELECT 16 * count(*) FROM locations)
ORDER BY day
