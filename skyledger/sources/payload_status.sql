-- Distinct landed payloads with the first reason they cannot become rows (null when valid).
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id) AS rn FROM payloads) WHERE rn = 1),
c AS (
  SELECT p.*, (location_id IN (SELECT location_id FROM locations)) AS known,
    coalesce(start_s IS NOT NULL AND end_s IS NOT NULL AND interval_s IS NOT NULL AND interval_s > 0
             AND end_s > start_s AND (end_s - start_s) % interval_s = 0, false) AS decodable
  FROM p
),
s AS (SELECT *, CASE WHEN decodable THEN (end_s - start_s) // interval_s END AS steps FROM c)
SELECT *,
  CASE WHEN NOT known THEN 'unknown_location'
       WHEN NOT decodable THEN 'undecodable'
       WHEN temperature_2m IS NULL OR relative_humidity_2m IS NULL OR apparent_temperature IS NULL
         OR precipitation_probability IS NULL OR precipitation IS NULL OR rain IS NULL OR wind_speed_10m IS NULL
         OR wind_direction_10m IS NULL OR wind_gusts_10m IS NULL OR weather_code IS NULL OR visibility IS NULL
         OR uv_index IS NULL OR cloud_cover IS NULL THEN 'missing_array'
       WHEN len(temperature_2m) <> steps OR len(relative_humidity_2m) <> steps OR len(apparent_temperature) <> steps
         OR len(precipitation_probability) <> steps OR len(precipitation) <> steps OR len(rain) <> steps
         OR len(wind_speed_10m) <> steps OR len(wind_direction_10m) <> steps OR len(wind_gusts_10m) <> steps
         OR len(weather_code) <> steps OR len(visibility) <> steps OR len(uv_index) <> steps
         OR len(cloud_cover) <> steps THEN 'length_mismatch' END AS reason
FROM s
