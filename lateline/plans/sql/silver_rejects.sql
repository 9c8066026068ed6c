SELECT *,
    CASE WHEN trip_id IS NULL THEN 'null_trip_id'
         WHEN route_id IS NULL THEN 'null_route_id'
         WHEN stop_id IS NULL THEN 'null_stop_id'
         WHEN delay_seconds IS NULL THEN 'null_delay'
         WHEN delay_seconds < -3600 THEN 'too_early'
         WHEN delay_seconds > 7200 THEN 'too_late' END AS reason
FROM bronze_observations
WHERE reason IS NOT NULL
