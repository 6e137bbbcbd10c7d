-- Fetchable locations without a valid payload for the day, and how many payloads were seen.
WITH s AS (SELECT location_id, count(*) AS seen, count_if(reason IS NULL) AS good FROM (:status)
           WHERE batch_day = DATE ':day' GROUP BY 1)
SELECT l.location_id, l.name, CAST(coalesce(s.seen, 0) AS BIGINT) AS payloads_seen
FROM locations l LEFT JOIN s USING (location_id)
WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND coalesce(s.good, 0) = 0
