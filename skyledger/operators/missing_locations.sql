-- Per raw batch: listed names absent from it, and its cities that are not listed.
WITH r AS (SELECT DISTINCT ingested_at AT TIME ZONE 'UTC' AS ingested_at, city FROM weather_raw),
b AS (SELECT DISTINCT ingested_at FROM r),
names AS (SELECT DISTINCT name FROM locations WHERE name IS NOT NULL)
SELECT b.ingested_at, n.name AS city, 'missing' AS kind FROM b CROSS JOIN names n
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.ingested_at = b.ingested_at AND r.city = n.name)
UNION ALL
SELECT ingested_at, city, 'unexpected' FROM r WHERE city IS NOT NULL AND city NOT IN (SELECT name FROM names)
