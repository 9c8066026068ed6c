SELECT {{operators/cleaned_route}} AS route_id, count(*) AS stop_updates, count(arrival) AS with_arrival,
    count(departure) FILTER (arrival IS NULL) AS departure_only,
    stop_updates - with_arrival - departure_only AS without_delay,
    avg(coalesce(arrival, 0)) AS avg_seconds_published, avg(arrival) AS avg_seconds_reported
FROM (
    SELECT coalesce(trip.route_id, '') AS route_id, stop.arrival.delay AS arrival, stop.departure.delay AS departure
    FROM ({{operators/stop_updates}})
)
GROUP BY 1
