-- Raw rows appended from valid landed payloads whose batch day the raw layer does not hold.
SELECT requested_at AT TIME ZONE 'UTC' AS ingested_at, city, date, temperature_2m, relative_humidity_2m,
  apparent_temperature, precipitation_probability, precipitation, rain, wind_speed_10m, wind_direction_10m,
  wind_gusts_10m, weather_code, visibility, uv_index, cloud_cover, batch_day
FROM (:exploded)
WHERE batch_day NOT IN (SELECT batch_day FROM weather_raw WHERE batch_day IS NOT NULL)
