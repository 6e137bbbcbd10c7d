-- Per batch day: batches and rows of each layer and raw batches not yet cleaned.
WITH days AS (
  SELECT batch_day AS day FROM weather_raw UNION SELECT batch_day FROM weather_cleaned
  UNION SELECT day FROM weather_daily
),
rw AS (SELECT batch_day AS day, count(DISTINCT ingested_at) AS raw_batches, count(*) AS raw_rows,
         count(DISTINCT CASE WHEN ingested_at NOT IN (SELECT ingested_at FROM weather_cleaned WHERE ingested_at IS NOT NULL)
                        THEN ingested_at END) AS untransformed
       FROM weather_raw GROUP BY 1),
cl AS (SELECT batch_day AS day, count(DISTINCT ingested_at) AS cleaned_batches, count(*) AS cleaned_rows
       FROM weather_cleaned GROUP BY 1),
dl AS (SELECT day, count(*) AS daily_rows FROM weather_daily GROUP BY 1)
SELECT days.day, CAST(coalesce(raw_batches, 0) AS BIGINT) AS raw_batches, CAST(coalesce(raw_rows, 0) AS BIGINT) AS raw_rows,
  CAST(coalesce(cleaned_batches, 0) AS BIGINT) AS cleaned_batches, CAST(coalesce(cleaned_rows, 0) AS BIGINT) AS cleaned_rows,
  CAST(coalesce(daily_rows, 0) AS BIGINT) AS daily_rows, CAST(coalesce(untransformed, 0) AS BIGINT) AS untransformed
FROM days LEFT JOIN rw USING (day) LEFT JOIN cl USING (day) LEFT JOIN dl USING (day)
WHERE days.day IS NOT NULL
