-- Peak and lowest temperature, highest UV index, cities and days over all latest daily rows.
SELECT max(max_temperature) AS peak_temperature, min(min_temperature) AS lowest_temperature,
  max(max_uv_index) AS max_uv_index, CAST(count(DISTINCT city) AS BIGINT) AS cities,
  CAST(count(DISTINCT day) AS BIGINT) AS days
FROM (:latest)
