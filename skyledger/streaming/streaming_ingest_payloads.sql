-- Every valid payload's rows with its request time as ingestion time and its batch day.
SELECT payload_id, location_id, city, date, temperature_2m, relative_humidity_2m, apparent_temperature,
  precipitation_probability, precipitation, rain, wind_speed_10m, wind_direction_10m, wind_gusts_10m,
  weather_code, visibility, uv_index, cloud_cover, requested_at AT TIME ZONE 'UTC' AS ingested_at, batch_day
FROM (:exploded)
