-- Each move of a vehicle from one stop to a different one.
SELECT stop_id AS from_stop_id, lead(stop_id) OVER trip AS to_stop_id, route_id, ingested_at, delay_seconds,
    lead(delay_seconds::BIGINT) OVER trip - delay_seconds AS gain
FROM ({{network/stop_calls}})
WINDOW trip AS (PARTITION BY trip_id, poll_date ORDER BY stop_sequence)
QUALIFY from_stop_id <> to_stop_id
