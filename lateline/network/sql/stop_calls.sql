-- The last word on each visit of a vehicle to a stop.
SELECT * FROM ({{operators/located_rows}})
QUALIFY row_number() OVER (
    PARTITION BY trip_id, poll_date, stop_sequence
    ORDER BY ingested_at DESC, delay_seconds DESC, stop_id DESC, route_id DESC
) = 1
