-- Raw batches whose ingestion time is absent from the cleaned layer.
SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at, max(batch_day) AS batch_day, CAST(count(*) AS BIGINT) AS rows
FROM weather_raw
WHERE ingested_at NOT IN (SELECT ingested_at FROM weather_cleaned WHERE ingested_at IS NOT NULL)
GROUP BY 1
