-- Landed payloads that cannot become rows, with the reason and the expected step count.
SELECT payload_id, location_id, batch_day, reason, CAST(CASE WHEN known THEN steps END AS BIGINT) AS expected_steps
FROM (:status) WHERE reason IS NOT NULL
