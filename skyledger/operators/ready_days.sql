-- Cleaned rows and cities per reporting day, and readiness against 16 rows per listed location.
SELECT day, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT city) AS BIGINT) AS cities,
  count(*) >= (SELECT 16 * count(*) FROM locations) AS ready
FROM weather_cleaned WHERE day IS NOT NULL GROUP BY day
