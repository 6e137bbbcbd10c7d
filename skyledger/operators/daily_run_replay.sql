-- Daily layer left by replaying daily runs in batch-day order: each reporting day is loaded
-- once, at the first batch day by which it holds 16 rows per listed location, from the
-- cleaned rows of batch days up to that one; loaded_at is 00:00 UTC of that batch day.
WITH e AS (:enriched),
c AS (SELECT day, batch_day, count(*) AS n FROM e WHERE day IS NOT NULL GROUP BY 1, 2),
cum AS (SELECT day, batch_day, sum(n) OVER (PARTITION BY day ORDER BY batch_day) AS s FROM c),
loads AS (SELECT day, min(batch_day) AS load_day FROM cum WHERE s >= (SELECT 16 * count(*) FROM locations) GROUP BY 1),
replay_rows AS (SELECT e.* FROM e JOIN loads USING (day) WHERE e.batch_day <= loads.load_day),
rolled AS (:rollup)
SELECT r.* EXCLUDE (loaded_at), CAST(l.load_day AS TIMESTAMP) AS loaded_at
FROM rolled r JOIN loads l USING (day)
