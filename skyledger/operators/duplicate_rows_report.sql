-- (batch, city, hour) groups with more than one row, and how many of them differ.
WITH r AS (SELECT * FROM weather_raw)
SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at, city, date AT TIME ZONE 'UTC' AS date,
  CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT ingested_at, city, date, temperature_2m, relative_humidity_2m, apparent_temperature,
        precipitation_probability, precipitation, rain, wind_speed_10m, wind_direction_10m, wind_gusts_10m,
        weather_code, visibility, uv_index, cloud_cover, batch_day, count(*) AS n
      FROM r GROUP BY ALL)
GROUP BY 1, 2, 3 HAVING sum(n) > 1
