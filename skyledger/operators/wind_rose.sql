-- Hours per city, compass sector and wind class.
WITH r AS (SELECT city, wind_category, ((wind_direction_10m % 360) + 360) % 360 AS d FROM weather_cleaned
           WHERE city IS NOT NULL AND wind_direction_10m IS NOT NULL AND NOT isnan(wind_direction_10m))
SELECT city, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][CAST(floor(((d + 22.5) % 360) / 45) AS INTEGER) + 1] AS sector,
  wind_category, CAST(count(*) AS BIGINT) AS hours
FROM r GROUP BY 1, 2, 3
