-- One request per fetchable location and listed day, routed to archive or forecast by age.
SELECT location_id, name, latitude, longitude, d AS day,
  CASE WHEN DATE ':today' - d >= 5 THEN 'archive' ELSE 'forecast' END AS endpoint
FROM locations CROSS JOIN (SELECT DISTINCT unnest(CAST(:days AS DATE[])) AS d)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
