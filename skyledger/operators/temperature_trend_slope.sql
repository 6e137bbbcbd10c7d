-- Least-squares trend of daily mean temperature per city, t in days since 2026-01-01.
WITH s AS (SELECT city, avg_temperature AS y, CAST(day - DATE '2026-01-01' AS DOUBLE) AS t FROM (:series)
           WHERE avg_temperature IS NOT NULL)
SELECT city, CAST(count(*) AS BIGINT) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
  CASE WHEN var_pop(y) > 0 THEN regr_r2(y, t) END AS r2
FROM s GROUP BY city HAVING count(*) >= 2
