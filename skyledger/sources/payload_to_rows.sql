-- One row per valid payload and step, values bound to hours by array position.
SELECT payload_id, location_id, city, date, temperature_2m, relative_humidity_2m, apparent_temperature,
  precipitation_probability, precipitation, rain, wind_speed_10m, wind_direction_10m, wind_gusts_10m,
  weather_code, visibility, uv_index, cloud_cover
FROM (:exploded)
