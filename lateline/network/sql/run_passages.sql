-- Each move of a vehicle from one stop to a different one, also across midnight.
SELECT stop_id AS from_stop_id, lead(stop_id) OVER trip AS to_stop_id, route_id, ingested_at,
    nullif(lead(delay_seconds::BIGINT) OVER trip, 0) - nullif(delay_seconds, 0) AS gain
FROM ({{network/run_calls}})
WINDOW trip AS (PARTITION BY trip_id, run ORDER BY stop_sequence)
QUALIFY from_stop_id <> to_stop_id
