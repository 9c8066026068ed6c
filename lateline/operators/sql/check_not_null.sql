SELECT column_name, trip_id, route_id, stop_id, stop_sequence, delay_category, ingested_at
FROM (
    SELECT 'trip_id' AS column_name, * FROM warehouse_observations WHERE trip_id IS NULL
    UNION ALL SELECT 'route_id', * FROM warehouse_observations WHERE route_id IS NULL
    UNION ALL SELECT 'stop_id', * FROM warehouse_observations WHERE stop_id IS NULL
    UNION ALL SELECT 'delay_category', * FROM warehouse_observations WHERE delay_category IS NULL
)
