-- Hourly temperature per city with gaps of at most 6 hours filled by linear interpolation.
WITH r AS (SELECT city, date AT TIME ZONE 'UTC' AS date,
             CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS t
           FROM weather_cleaned WHERE city IS NOT NULL AND date IS NOT NULL),
obs AS (SELECT city, date, avg(t) AS o FROM r GROUP BY 1, 2),
axis AS (SELECT city, unnest(generate_series(date_trunc('hour', min(date)), date_trunc('hour', max(date)), INTERVAL 1 HOUR)) AS date
         FROM r GROUP BY city),
s AS (SELECT a.city, a.date, o.o, epoch(a.date) / 3600.0 AS h FROM axis a LEFT JOIN obs o USING (city, date)),
n AS (SELECT *,
        last_value(CASE WHEN o IS NOT NULL THEN h END IGNORE NULLS) OVER (PARTITION BY city ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ph,
        last_value(o IGNORE NULLS) OVER (PARTITION BY city ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
        first_value(CASE WHEN o IS NOT NULL THEN h END IGNORE NULLS) OVER (PARTITION BY city ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nh,
        first_value(o IGNORE NULLS) OVER (PARTITION BY city ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
      FROM s)
SELECT city, date,
  CASE WHEN o IS NOT NULL THEN o WHEN nh - ph <= 6 THEN pv + (nv - pv) * (h - ph) / (nh - ph) END AS temperature,
  coalesce(o IS NULL AND nh - ph <= 6, false) AS filled
FROM n
