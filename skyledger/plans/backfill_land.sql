-- Daily rows recomputed by landing a request's days: per location and day the valid payload
-- requested last is landed, stamped 00:00 at UTC+8 of its day, cleaned with the run time, and
-- reporting days d and d+1 of every landed day d are rolled up from all their cleaned rows.
WITH win AS (SELECT start_day, end_day FROM (:window) WHERE valid AND request_id = (:request)),
days AS (SELECT CAST(unnest(generate_series(start_day, end_day, INTERVAL 1 DAY)) AS DATE) AS day FROM win),
want AS (SELECT day FROM days WHERE :keep_held OR day NOT IN (SELECT batch_day FROM weather_raw)),
new_raw AS (
  SELECT CAST(batch_day AS TIMESTAMP) - INTERVAL 8 HOUR AS ingested_at, city, date, temperature_2m,
    relative_humidity_2m, apparent_temperature, precipitation_probability, precipitation, rain, wind_speed_10m,
    wind_direction_10m, wind_gusts_10m, weather_code, visibility, uv_index, cloud_cover, batch_day
  FROM (:chosen) WHERE batch_day IN (SELECT day FROM want)
),
fetched AS (SELECT DISTINCT batch_day AS day FROM new_raw),
cleaned_old AS (
  SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at, transformed_at AT TIME ZONE 'UTC' AS transformed_at, city,
    date AT TIME ZONE 'UTC' AS date, temperature_2m, relative_humidity_2m, apparent_temperature,
    precipitation_probability, precipitation, rain, wind_speed_10m, wind_direction_10m, wind_gusts_10m,
    weather_code, visibility, uv_index, cloud_cover, feels_hotter, heat_category, rain_category, wind_category,
    is_extreme_weather, batch_day, day
  FROM weather_cleaned
  WHERE NOT (:replace_cleaned AND batch_day IN (SELECT day FROM fetched))
),
cleaned_now AS (SELECT * FROM cleaned_old UNION ALL SELECT * FROM (:enrich)),
affected AS (SELECT day FROM fetched UNION SELECT CAST(day + 1 AS DATE) FROM fetched)
SELECT * FROM (:rollup) WHERE day IN (SELECT day FROM affected)
