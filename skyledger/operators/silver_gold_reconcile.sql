-- Stored daily rows (latest load; among ties the one agreeing with the fresh rollup)
-- against a fresh rollup of all cleaned rows, per city and day.
WITH fresh AS (:fresh),
stored AS (:latest),
pairs AS (
  SELECT coalesce(s.city, f.city) AS city, coalesce(s.day, f.day) AS day, s.city IS NOT NULL AS has_s,
    f.city IS NOT NULL AS has_f,
    list_sort(list_filter([
      CASE WHEN (s.avg_temperature IS NULL) <> (f.avg_temperature IS NULL) OR abs(s.avg_temperature - f.avg_temperature) > 0.005 THEN 'avg_temperature' END,
      CASE WHEN (s.min_temperature IS NULL) <> (f.min_temperature IS NULL) OR abs(s.min_temperature - f.min_temperature) > 0.005 THEN 'min_temperature' END,
      CASE WHEN (s.max_temperature IS NULL) <> (f.max_temperature IS NULL) OR abs(s.max_temperature - f.max_temperature) > 0.005 THEN 'max_temperature' END,
      CASE WHEN (s.avg_apparent_temperature IS NULL) <> (f.avg_apparent_temperature IS NULL) OR abs(s.avg_apparent_temperature - f.avg_apparent_temperature) > 0.005 THEN 'avg_apparent_temperature' END,
      CASE WHEN (s.avg_humidity IS NULL) <> (f.avg_humidity IS NULL) OR abs(s.avg_humidity - f.avg_humidity) > 0.005 THEN 'avg_humidity' END,
      CASE WHEN (s.total_precipitation IS NULL) <> (f.total_precipitation IS NULL) OR abs(s.total_precipitation - f.total_precipitation) > 0.005 THEN 'total_precipitation' END,
      CASE WHEN (s.max_precipitation IS NULL) <> (f.max_precipitation IS NULL) OR abs(s.max_precipitation - f.max_precipitation) > 0.005 THEN 'max_precipitation' END,
      CASE WHEN (s.avg_wind_speed IS NULL) <> (f.avg_wind_speed IS NULL) OR abs(s.avg_wind_speed - f.avg_wind_speed) > 0.005 THEN 'avg_wind_speed' END,
      CASE WHEN (s.max_wind_gusts IS NULL) <> (f.max_wind_gusts IS NULL) OR abs(s.max_wind_gusts - f.max_wind_gusts) > 0.005 THEN 'max_wind_gusts' END,
      CASE WHEN (s.avg_cloud_cover IS NULL) <> (f.avg_cloud_cover IS NULL) OR abs(s.avg_cloud_cover - f.avg_cloud_cover) > 0.005 THEN 'avg_cloud_cover' END,
      CASE WHEN (s.max_uv_index IS NULL) <> (f.max_uv_index IS NULL) OR abs(s.max_uv_index - f.max_uv_index) > 0.005 THEN 'max_uv_index' END,
      CASE WHEN (s.avg_visibility IS NULL) <> (f.avg_visibility IS NULL) OR abs(s.avg_visibility - f.avg_visibility) > 0.005 THEN 'avg_visibility' END,
      CASE WHEN s.dominant_heat_category IS DISTINCT FROM f.dominant_heat_category THEN 'dominant_heat_category' END,
      CASE WHEN s.dominant_rain_category IS DISTINCT FROM f.dominant_rain_category THEN 'dominant_rain_category' END,
      CASE WHEN s.dominant_wind_category IS DISTINCT FROM f.dominant_wind_category THEN 'dominant_wind_category' END,
      CASE WHEN s.extreme_weather_hours IS DISTINCT FROM f.extreme_weather_hours THEN 'extreme_weather_hours' END,
      CASE WHEN s.feels_hotter_hours IS DISTINCT FROM f.feels_hotter_hours THEN 'feels_hotter_hours' END,
      CASE WHEN s.hours_of_data IS DISTINCT FROM f.hours_of_data THEN 'hours_of_data' END
    ], lambda x: x IS NOT NULL)) AS diff
  FROM stored s FULL JOIN fresh f ON s.city = f.city AND s.day = f.day
),
best AS (SELECT *, row_number() OVER (PARTITION BY city, day ORDER BY len(diff), diff) AS rn FROM pairs)
SELECT city, day,
  CASE WHEN NOT has_f THEN 'only_daily' WHEN NOT has_s THEN 'only_cleaned' WHEN len(diff) = 0 THEN 'match' ELSE 'mismatch' END AS status,
  CASE WHEN has_f AND has_s AND len(diff) > 0 THEN diff ELSE CAST([] AS VARCHAR[]) END AS differing
FROM best WHERE rn = 1
