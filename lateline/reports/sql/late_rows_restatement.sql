WITH timed AS (
    SELECT *, date_trunc('hour', {{operators/parsed_poll_time}}) AS hour_start,
        kafka_timestamp >= hour_start + INTERVAL 1 HOUR AS is_late
    FROM bronze_observations
    WHERE trip_id <> '' AND route_id IS NOT NULL AND stop_id IS NOT NULL AND delay_seconds BETWEEN -3600 AND 7200
)
SELECT hour_start, count(*) FILTER (NOT is_late) AS rows_at_close, count(*) FILTER (is_late) AS late_rows,
    avg(delay_seconds) FILTER (NOT is_late) AS avg_seconds_at_close, avg(delay_seconds) AS avg_seconds_restated,
    max(kafka_timestamp) AS last_arrival
FROM timed
WHERE hour_start IS NOT NULL
GROUP BY hour_start
HAVING late_rows > 0
