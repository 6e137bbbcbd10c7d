-- Daily rows added by the scheduled run for day D: the day's payloads are ingested unless the raw
-- layer holds D, every raw batch absent from the cleaned layer is cleaned, and every ready
-- reporting day absent from the daily layer is rolled up.
WITH new_raw AS (SELECT * FROM (:ingest) WHERE batch_day = DATE ':day'),
raw_now AS (
  SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at, city, date AT TIME ZONE 'UTC' AS date, temperature_2m,
    relative_humidity_2m, apparent_temperature, precipitation_probability, precipitation, rain, wind_speed_10m,
    wind_direction_10m, wind_gusts_10m, weather_code, visibility, uv_index, cloud_cover, batch_day
  FROM weather_raw
  UNION ALL SELECT * FROM new_raw
),
cleaned_old AS (
  SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at, transformed_at AT TIME ZONE 'UTC' AS transformed_at, city,
    date AT TIME ZONE 'UTC' AS date, temperature_2m, relative_humidity_2m, apparent_temperature,
    precipitation_probability, precipitation, rain, wind_speed_10m, wind_direction_10m, wind_gusts_10m,
    weather_code, visibility, uv_index, cloud_cover, feels_hotter, heat_category, rain_category, wind_category,
    is_extreme_weather, batch_day, day
  FROM weather_cleaned
),
cleaned_now AS (
  SELECT * FROM cleaned_old
  UNION ALL SELECT * FROM (:enrich)
),
pending AS (
  SELECT day FROM cleaned_now
  WHERE day IS NOT NULL AND day NOT IN (SELECT day FROM weather_daily WHERE day IS NOT NULL)
  GROUP BY day HAVING count(*) >= (SELECT 16 * count(*) FROM locations)
)
SELECT * FROM (:rollup) WHERE day IN (SELECT day FROM pending)
