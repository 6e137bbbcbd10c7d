-- Daily total precipitation for selected cities: every day any of them has, per city.
WITH sel AS (SELECT DISTINCT unnest(:cities) AS city),
l AS (SELECT day, city, sum(total_precipitation) AS total_precipitation FROM (:latest)
      WHERE city IN (SELECT city FROM sel) GROUP BY 1, 2)
SELECT d.day, sel.city, l.total_precipitation
FROM (SELECT DISTINCT day FROM l) d CROSS JOIN sel LEFT JOIN l ON l.day = d.day AND l.city = sel.city
