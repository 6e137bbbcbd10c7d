-- Catalog entries that would break fetching or matching, with their sorted issue codes.
WITH dup AS (SELECT name FROM locations WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT location_id) > 1),
codes AS (
  SELECT location_id, name, list_sort(list_filter([
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null_coordinates' END,
    CASE WHEN latitude < -90 OR latitude > 90 OR isnan(latitude) THEN 'bad_latitude' END,
    CASE WHEN longitude < -180 OR longitude > 180 OR isnan(longitude) THEN 'bad_longitude' END,
    CASE WHEN regexp_matches(name, '^\s|\s$') THEN 'untrimmed_name' END,
    CASE WHEN name IN (SELECT name FROM dup) THEN 'duplicate_name' END,
    CASE WHEN name IS NULL THEN 'null_name' END], lambda x: x IS NOT NULL)) AS issues
  FROM locations
)
SELECT location_id, name, issues FROM codes WHERE len(issues) > 0
