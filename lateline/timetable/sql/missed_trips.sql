WITH trips AS (
    SELECT trip_id, service_date, min(route_id) AS route_id, min(scheduled_arrival) AS scheduled_start,
        max(scheduled_arrival) AS scheduled_end, count(DISTINCT stop_sequence) AS scheduled_stops
    FROM timetable
    WHERE trip_id <> '' AND scheduled_arrival IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT ingested_at)
    FROM silver_observations
    WHERE ingested_at BETWEEN scheduled_start AND scheduled_end
) AS feed_polls
FROM trips
WHERE NOT EXISTS (
    FROM silver_observations seen
    WHERE seen.trip_id = trips.trip_id
        AND ingested_at BETWEEN scheduled_start - INTERVAL 1 HOUR AND scheduled_end + INTERVAL 2 HOUR
)
