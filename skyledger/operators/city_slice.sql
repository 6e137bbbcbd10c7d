-- Latest daily rows of the chosen cities within an inclusive day range.
SELECT city, day, avg_temperature, min_temperature, max_temperature, avg_apparent_temperature, avg_humidity,
  total_precipitation, max_precipitation, avg_wind_speed, max_wind_gusts, avg_cloud_cover, max_uv_index,
  avg_visibility, dominant_heat_category, dominant_rain_category, dominant_wind_category, extreme_weather_hours,
  feels_hotter_hours, hours_of_data, loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM (:latest) WHERE list_contains(:cities, city) AND day BETWEEN DATE ':first_day' AND DATE ':last_day'
