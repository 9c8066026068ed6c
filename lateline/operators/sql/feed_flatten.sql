SELECT coalesce(trip.trip_id, '') AS trip_id, coalesce(trip.route_id, '') AS route_id,
    coalesce(stop.stop_id, '') AS stop_id, coalesce(stop.stop_sequence, 0) AS stop_sequence,
    coalesce(stop.arrival.delay, 0) AS delay_seconds,
    strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS ingested_at
FROM ({{operators/stop_updates}})
