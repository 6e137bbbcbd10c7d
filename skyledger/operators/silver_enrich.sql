-- Cleaned and classified raw rows: one row per raw row, readings rounded to hundredths
-- (halves to even), then flags and classes computed from the rounded readings.
WITH raw AS (
  SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at, city, date AT TIME ZONE 'UTC' AS date,
    round_even(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END * 100, 0) / 100 AS temperature_2m,
    round_even(CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END * 100, 0) / 100 AS relative_humidity_2m,
    round_even(CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END * 100, 0) / 100 AS apparent_temperature,
    round_even(CASE WHEN isnan(precipitation_probability) THEN NULL ELSE precipitation_probability END * 100, 0) / 100 AS precipitation_probability,
    round_even(CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END * 100, 0) / 100 AS precipitation,
    round_even(CASE WHEN isnan(rain) THEN NULL ELSE rain END * 100, 0) / 100 AS rain,
    round_even(CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END * 100, 0) / 100 AS wind_speed_10m,
    round_even(CASE WHEN isnan(wind_direction_10m) THEN NULL ELSE wind_direction_10m END * 100, 0) / 100 AS wind_direction_10m,
    round_even(CASE WHEN isnan(wind_gusts_10m) THEN NULL ELSE wind_gusts_10m END * 100, 0) / 100 AS wind_gusts_10m,
    CAST(trunc(CASE WHEN isnan(weather_code) THEN NULL ELSE weather_code END) AS INTEGER) AS weather_code,
    round_even(CASE WHEN isnan(visibility) THEN NULL ELSE visibility END * 100, 0) / 100 AS visibility,
    round_even(CASE WHEN isnan(uv_index) THEN NULL ELSE uv_index END * 100, 0) / 100 AS uv_index,
    round_even(CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END * 100, 0) / 100 AS cloud_cover,
    batch_day
  FROM :raw
)
SELECT ingested_at, TIMESTAMP ':run_ts' AS transformed_at, city, date,
  temperature_2m, relative_humidity_2m, apparent_temperature, precipitation_probability,
  precipitation, rain, wind_speed_10m, wind_direction_10m, wind_gusts_10m, weather_code,
  visibility, uv_index, cloud_cover,
  coalesce(apparent_temperature > temperature_2m + 2, false) AS feels_hotter,
  CASE WHEN temperature_2m < 10 THEN 'Cold' WHEN temperature_2m < 18 THEN 'Cool'
       WHEN temperature_2m < 25 THEN 'Warm' WHEN temperature_2m < 32 THEN 'Hot' ELSE 'Extreme' END AS heat_category,
  CASE WHEN precipitation = 0 THEN 'None' WHEN precipitation < 1 THEN 'Light'
       WHEN precipitation < 5 THEN 'Moderate' ELSE 'Heavy' END AS rain_category,
  CASE WHEN wind_speed_10m < 10 THEN 'Calm' WHEN wind_speed_10m < 30 THEN 'Breezy'
       WHEN wind_speed_10m < 60 THEN 'Windy' ELSE 'Storm' END AS wind_category,
  coalesce(weather_code IN (75, 76, 77, 85, 86, 95, 96, 97, 98, 99), false) AS is_extreme_weather,
  batch_day,
  CAST(date + INTERVAL 8 HOUR AS DATE) AS day
FROM raw
