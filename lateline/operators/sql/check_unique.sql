SELECT trip_id, stop_id, stop_sequence, ingested_at, count(*) AS n_records
FROM warehouse_observations
WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
