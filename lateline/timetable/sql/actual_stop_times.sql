WITH calls AS (
    SELECT trip_id, service_date, route_id, stop_sequence, stop_id, scheduled_arrival
    FROM timetable
    WHERE trip_id <> '' AND scheduled_arrival IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, service_date, stop_sequence ORDER BY scheduled_arrival, stop_id, route_id
    ) = 1
), reported AS (
    SELECT calls.*, seen.delay_seconds AS own
    FROM calls LEFT JOIN silver_observations seen
        ON seen.trip_id = calls.trip_id AND seen.stop_sequence = calls.stop_sequence AND seen.delay_seconds <> 0
        AND ingested_at BETWEEN scheduled_arrival - INTERVAL 1 HOUR AND scheduled_arrival + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY calls.trip_id, service_date, calls.stop_sequence ORDER BY ingested_at DESC, own DESC
    ) = 1
), carried AS (
    SELECT *,
        last_value(own IGNORE NULLS) OVER (PARTITION BY trip_id, service_date ORDER BY stop_sequence) AS delay_seconds
    FROM reported
)
SELECT * EXCLUDE (own),
    CASE WHEN own IS NOT NULL THEN 'reported' WHEN delay_seconds IS NOT NULL THEN 'carried' ELSE 'unknown'
    END AS source,
    scheduled_arrival + to_seconds(delay_seconds) AS actual_arrival
FROM carried
