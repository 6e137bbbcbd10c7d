-- Distinct raw rows with the first failing validation rule (null when accepted).
WITH d AS (SELECT DISTINCT * FROM weather_raw),
k AS (SELECT *, count(*) OVER (PARTITION BY ingested_at, city, date) AS same_key FROM d)
SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at, city, date AT TIME ZONE 'UTC' AS date,
  temperature_2m, relative_humidity_2m, apparent_temperature, precipitation_probability, precipitation, rain,
  wind_speed_10m, wind_direction_10m, wind_gusts_10m, weather_code, visibility, uv_index, cloud_cover, batch_day,
  CASE WHEN city IS NULL THEN 'null_city' WHEN date IS NULL THEN 'null_date'
       WHEN city NOT IN (SELECT name FROM locations WHERE name IS NOT NULL) THEN 'unknown_city'
       WHEN temperature_2m IS NULL OR isnan(temperature_2m) THEN 'null_temperature'
       WHEN temperature_2m < -50 OR temperature_2m > 60 THEN 'temperature_range'
       WHEN precipitation < 0 AND NOT isnan(precipitation) THEN 'negative_precipitation'
       WHEN same_key > 1 THEN 'conflict' END AS reason
FROM k
