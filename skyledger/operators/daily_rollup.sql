-- Daily summary per city and reporting day (UTC+8) of cleaned hourly rows.
-- Means of whole hundredths are rounded to hundredths as doubles, halves to even; the dominant
-- label has the most rows, then the earliest first hour, then the greatest name.
WITH rows AS (
  SELECT city, date AT TIME ZONE 'UTC' AS ts,
    CAST((date AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day,
    CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS t,
    CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END AS a,
    CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS h,
    CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS p,
    CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS w,
    CASE WHEN isnan(wind_gusts_10m) THEN NULL ELSE wind_gusts_10m END AS g,
    CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS c,
    CASE WHEN isnan(uv_index) THEN NULL ELSE uv_index END AS u,
    CASE WHEN isnan(visibility) THEN NULL ELSE visibility END AS v,
    heat_category, rain_category, wind_category, is_extreme_weather, feels_hotter
  FROM :cleaned
  WHERE city IS NOT NULL AND date IS NOT NULL
),
agg AS (
  SELECT city, day,
    round_even(sum(CAST(round_even(t * 100, 0) AS BIGINT)) / (count(t) * 100) * 100, 0) / 100 AS avg_temperature,
    min(t) AS min_temperature,
    max(t) AS max_temperature,
    round_even(sum(CAST(round_even(a * 100, 0) AS BIGINT)) / (count(a) * 100) * 100, 0) / 100 AS avg_apparent_temperature,
    round_even(sum(CAST(round_even(h * 100, 0) AS BIGINT)) / (count(h) * 100) * 100, 0) / 100 AS avg_humidity,
    coalesce(sum(CAST(round_even(p * 100, 0) AS BIGINT)), 0) / 100 AS total_precipitation,
    max(p) AS max_precipitation,
    round_even(sum(CAST(round_even(w * 100, 0) AS BIGINT)) / (count(w) * 100) * 100, 0) / 100 AS avg_wind_speed,
    max(g) AS max_wind_gusts,
    round_even(sum(CAST(round_even(c * 100, 0) AS BIGINT)) / (count(c) * 100) * 100, 0) / 100 AS avg_cloud_cover,
    max(u) AS max_uv_index,
    round_even(sum(CAST(round_even(v * 100, 0) AS BIGINT)) / (count(v) * 100) * 100, 0) / 100 AS avg_visibility,
    CAST(count_if(is_extreme_weather) AS BIGINT) AS extreme_weather_hours,
    CAST(count_if(feels_hotter) AS BIGINT) AS feels_hotter_hours,
    CAST(count(*) AS BIGINT) AS hours_of_data
  FROM rows GROUP BY city, day
),
labels AS (
  SELECT city, day, 'heat' AS kind, heat_category AS label, count(*) AS n, min(ts) AS first FROM rows WHERE heat_category IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT city, day, 'rain', rain_category, count(*), min(ts) FROM rows WHERE rain_category IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT city, day, 'wind', wind_category, count(*), min(ts) FROM rows WHERE wind_category IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT city, day, kind, label FROM (
    SELECT *, row_number() OVER (PARTITION BY city, day, kind ORDER BY n DESC, first ASC, label DESC) AS rn
    FROM labels) WHERE rn = 1
)
SELECT agg.city, agg.day, avg_temperature, min_temperature, max_temperature, avg_apparent_temperature,
  avg_humidity, total_precipitation, max_precipitation, avg_wind_speed, max_wind_gusts, avg_cloud_cover,
  max_uv_index, avg_visibility,
  bh.label AS dominant_heat_category, br.label AS dominant_rain_category, bw.label AS dominant_wind_category,
  extreme_weather_hours, feels_hotter_hours, hours_of_data, TIMESTAMP ':run_ts' AS loaded_at
FROM agg
LEFT JOIN best bh ON bh.city = agg.city AND bh.day = agg.day AND bh.kind = 'heat'
LEFT JOIN best br ON br.city = agg.city AND br.day = agg.day AND br.kind = 'rain'
LEFT JOIN best bw ON bw.city = agg.city AND bw.day = agg.day AND bw.kind = 'wind'
