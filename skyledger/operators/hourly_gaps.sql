-- City-days (UTC) with fewer than 24 distinct hours and the absent hours.
WITH h AS (SELECT DISTINCT city, CAST(date AT TIME ZONE 'UTC' AS DATE) AS obs_day,
             CAST(hour(date AT TIME ZONE 'UTC') AS INTEGER) AS hr
           FROM weather_raw WHERE city IS NOT NULL AND date IS NOT NULL),
g AS (SELECT city, obs_day, list(hr) AS hrs, count(*) AS present FROM h GROUP BY 1, 2)
SELECT city, obs_day, CAST(present AS BIGINT) AS hours_present,
  list_sort(list_filter(CAST(range(0, 24) AS INTEGER[]), lambda x: NOT list_contains(hrs, x))) AS missing_hours
FROM g WHERE present < 24
