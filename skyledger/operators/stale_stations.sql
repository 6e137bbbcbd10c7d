-- Listed stations whose newest raw hour is more than 3 days behind the newest overall.
WITH t AS (SELECT max(date) AT TIME ZONE 'UTC' AS newest FROM weather_raw),
l AS (SELECT city, max(date) AT TIME ZONE 'UTC' AS latest_date FROM weather_raw
      WHERE city IS NOT NULL AND date IS NOT NULL GROUP BY city)
SELECT location_id, name, latest_date,
  CAST(floor(epoch_us((SELECT newest FROM t)) - epoch_us(latest_date)) // 86400000000 AS BIGINT) AS days_behind
FROM locations LEFT JOIN l ON l.city = locations.name
WHERE latest_date IS NULL OR latest_date < (SELECT newest FROM t) - INTERVAL 3 DAY
