-- Runs of at least three consecutive days with maximum temperature of 32 or more.
WITH h AS (SELECT city, day, max_temperature,
             day - CAST(row_number() OVER (PARTITION BY city ORDER BY day) AS INTEGER) AS grp
           FROM (:series) WHERE max_temperature >= 32)
SELECT city, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS BIGINT) AS days, max(max_temperature) AS peak_temperature
FROM h GROUP BY city, grp HAVING count(*) >= 3
