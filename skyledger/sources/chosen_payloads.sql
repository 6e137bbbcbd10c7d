-- Per location and batch day, the valid payload requested last (ties: greatest payload id).
SELECT * EXCLUDE (pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id, batch_day ORDER BY requested_at DESC, payload_id DESC) AS pick
  FROM (:status) WHERE reason IS NULL
) WHERE pick = 1
