-- Every raw row of the batch with the greatest ingestion time.
SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at, city, date AT TIME ZONE 'UTC' AS date,
  temperature_2m, relative_humidity_2m, apparent_temperature, precipitation_probability, precipitation, rain,
  wind_speed_10m, wind_direction_10m, wind_gusts_10m, weather_code, visibility, uv_index, cloud_cover, batch_day
FROM weather_raw WHERE ingested_at = (SELECT max(ingested_at) FROM weather_raw)
