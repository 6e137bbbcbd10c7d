-- Change of daily mean temperature and precipitation from the previous calendar day.
SELECT s.city, s.day, s.avg_temperature - p.avg_temperature AS temperature_change,
  s.total_precipitation - p.total_precipitation AS precipitation_change
FROM (:series) s LEFT JOIN (:series) p ON p.city = s.city AND p.day = s.day - 1
