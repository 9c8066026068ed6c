-- The warehouse rows that every mart reads, with the flag and the times typed again.
SELECT trip_id, route_id, stop_id, stop_sequence, delay_seconds, delay_minutes, delay_category,
    CASE WHEN lower(trim(is_delayed, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
         WHEN lower(trim(is_delayed, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_delayed,
    try_cast(ingested_at AS TIMESTAMP) AS ingested_at,
    try_cast(processed_at AS TIMESTAMP) AS processed_at
FROM warehouse_observations
WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL AND trip_id <> ''
