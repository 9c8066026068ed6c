WITH calls AS ({{network/stop_calls}}),
marked AS (
    SELECT *, EXISTS (
        FROM calls other
        WHERE other.stop_id = own.stop_id AND other.trip_id <> own.trip_id AND other.delay_seconds > 900
            AND other.ingested_at < own.ingested_at AND other.ingested_at >= own.ingested_at - INTERVAL 15 MINUTE
    ) AS is_exposed
    FROM calls own
)
SELECT stop_id, count(*) AS calls, count(*) FILTER (delay_seconds > 900) AS severe_calls,
    count(*) FILTER (is_exposed) AS exposed_calls, avg(delay_seconds) FILTER (is_exposed) AS exposed_avg_seconds,
    avg(delay_seconds) FILTER (NOT is_exposed) AS other_avg_seconds
FROM marked
GROUP BY stop_id
