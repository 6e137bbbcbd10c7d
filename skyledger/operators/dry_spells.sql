-- Runs of at least seven consecutive days without precipitation.
WITH h AS (SELECT city, day, day - CAST(row_number() OVER (PARTITION BY city ORDER BY day) AS INTEGER) AS grp
           FROM (:series) WHERE total_precipitation = 0)
SELECT city, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS BIGINT) AS days
FROM h GROUP BY city, grp HAVING count(*) >= 7
