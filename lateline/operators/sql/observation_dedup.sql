SELECT trip_id, route_id, stop_id, stop_sequence, ingested_at,
    first(delay_seconds ORDER BY kafka_timestamp, delay_seconds DESC NULLS LAST) AS delay_seconds,
    min(kafka_timestamp) AS kafka_timestamp, count(*) AS copies,
    count(DISTINCT delay_seconds) > 1 AS conflicting
FROM bronze_observations
GROUP BY 1, 2, 3, 4, 5
