-- Every valid payload exploded into one row per step, with its request time and batch day.
WITH v AS (SELECT * FROM (:status) WHERE reason IS NULL),
x AS (SELECT v.*, unnest(range(0, CAST(steps AS BIGINT))) AS i FROM v)
SELECT payload_id, x.location_id, l.name AS city, make_timestamp(CAST((start_s + i * interval_s) * 1000000 AS BIGINT)) AS date,
  CASE WHEN isnan(temperature_2m[i + 1]) THEN NULL ELSE temperature_2m[i + 1] END AS temperature_2m,
  CASE WHEN isnan(relative_humidity_2m[i + 1]) THEN NULL ELSE relative_humidity_2m[i + 1] END AS relative_humidity_2m,
  CASE WHEN isnan(apparent_temperature[i + 1]) THEN NULL ELSE apparent_temperature[i + 1] END AS apparent_temperature,
  CASE WHEN isnan(precipitation_probability[i + 1]) THEN NULL ELSE precipitation_probability[i + 1] END AS precipitation_probability,
  CASE WHEN isnan(precipitation[i + 1]) THEN NULL ELSE precipitation[i + 1] END AS precipitation,
  CASE WHEN isnan(rain[i + 1]) THEN NULL ELSE rain[i + 1] END AS rain,
  CASE WHEN isnan(wind_speed_10m[i + 1]) THEN NULL ELSE wind_speed_10m[i + 1] END AS wind_speed_10m,
  CASE WHEN isnan(wind_direction_10m[i + 1]) THEN NULL ELSE wind_direction_10m[i + 1] END AS wind_direction_10m,
  CASE WHEN isnan(wind_gusts_10m[i + 1]) THEN NULL ELSE wind_gusts_10m[i + 1] END AS wind_gusts_10m,
  CASE WHEN isnan(weather_code[i + 1]) THEN NULL ELSE weather_code[i + 1] END AS weather_code,
  CASE WHEN isnan(visibility[i + 1]) THEN NULL ELSE visibility[i + 1] END AS visibility,
  CASE WHEN isnan(uv_index[i + 1]) THEN NULL ELSE uv_index[i + 1] END AS uv_index,
  CASE WHEN isnan(cloud_cover[i + 1]) THEN NULL ELSE cloud_cover[i + 1] END AS cloud_cover,
  requested_at, batch_day
FROM x JOIN locations l ON l.location_id = x.location_id
