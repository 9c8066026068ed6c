SELECT DISTINCT trip_id, route_id, stop_id, stop_sequence, delay_seconds, ingested_at FROM bronze_observations
