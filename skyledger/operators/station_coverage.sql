-- Per listed station: how completely the raw layer covers its UTC observation days.
WITH d AS (
  SELECT city, CAST(date AT TIME ZONE 'UTC' AS DATE) AS obs_day, count(*) AS n,
    count(DISTINCT date_trunc('hour', date AT TIME ZONE 'UTC')) AS hours
  FROM weather_raw WHERE city IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
),
c AS (SELECT city, min(obs_day) AS first_day, max(obs_day) AS last_day, count(*) AS days_with_data,
        count_if(hours >= 24) AS full_days, sum(n) AS rows FROM d GROUP BY city)
SELECT location_id, name, first_day, last_day, CAST(coalesce(days_with_data, 0) AS BIGINT) AS days_with_data,
  CAST(coalesce(full_days, 0) AS BIGINT) AS full_days,
  CAST(coalesce(last_day - first_day + 1 - days_with_data, 0) AS BIGINT) AS gap_days,
  CAST(coalesce(rows, 0) AS BIGINT) AS rows
FROM locations LEFT JOIN c ON c.city = locations.name
