-- The request a backfill run handles by default: among valid requests of the given modes, the
-- one with the most planned days (counting only days with a usable payload when asked).
SELECT request_id FROM (:plan)
WHERE mode IN (:modes) AND (NOT :need_payloads OR day IN (SELECT batch_day FROM (:status) WHERE reason IS NULL))
GROUP BY request_id ORDER BY count(*) DESC, request_id LIMIT 1
