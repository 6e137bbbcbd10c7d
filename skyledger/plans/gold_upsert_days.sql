-- The daily layer after replacing the listed days with their fresh rollup.
SELECT city, day, avg_temperature, min_temperature, max_temperature, avg_apparent_temperature, avg_humidity,
  total_precipitation, max_precipitation, avg_wind_speed, max_wind_gusts, avg_cloud_cover, max_uv_index,
  avg_visibility, dominant_heat_category, dominant_rain_category, dominant_wind_category, extreme_weather_hours,
  feels_hotter_hours, hours_of_data, loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM weather_daily WHERE day IS NULL OR day NOT IN (:days)
UNION ALL
SELECT * FROM (:rollup) WHERE day IN (:days)
