-- The Silver rows that name a trip and have a poll time.
SELECT *, ingested_at::DATE AS poll_date FROM silver_observations WHERE trip_id <> '' AND ingested_at IS NOT NULL
