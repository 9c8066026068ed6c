WITH reports AS (
    SELECT trip_id, poll_date, stop_sequence, ingested_at, max(delay_seconds) AS delay_seconds
    FROM ({{operators/located_rows}}) GROUP BY ALL
), errors AS (
    SELECT ((epoch_us(calls.ingested_at) - epoch_us(reports.ingested_at)) // 60000000)::INT AS lead_minutes,
        reports.delay_seconds::BIGINT - calls.delay_seconds AS miss
    FROM reports JOIN ({{network/stop_calls}}) calls USING (trip_id, poll_date, stop_sequence)
    WHERE reports.ingested_at < calls.ingested_at
)
SELECT lead_minutes, count(*) AS estimates, avg(miss) AS mean_error_seconds,
    avg(abs(miss)) AS mean_abs_error_seconds, 100 * avg((abs(miss) <= 60)::INT) AS within_minute_pct
FROM errors
GROUP BY lead_minutes
