-- Distinct days per layer.
SELECT DISTINCT 'raw' AS layer, batch_day AS day FROM weather_raw WHERE batch_day IS NOT NULL
UNION SELECT DISTINCT 'cleaned', batch_day FROM weather_cleaned WHERE batch_day IS NOT NULL
UNION SELECT DISTINCT 'daily', day FROM weather_daily WHERE day IS NOT NULL
