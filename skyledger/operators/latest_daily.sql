-- Latest daily rows: per city and day, the rows with the greatest loaded_at (ties kept).
SELECT * FROM (
  SELECT *, max(loaded_at) OVER (PARTITION BY city, day) AS newest FROM weather_daily WHERE day IS NOT NULL
) WHERE loaded_at = newest
