WITH seen AS (
    SELECT row_number() OVER () AS number, * FROM silver_observations WHERE trip_id = ''
), candidates AS (
    SELECT seen.* EXCLUDE (trip_id), plan.trip_id, service_date,
        abs(epoch_us(ingested_at) - epoch_us(scheduled_arrival) - delay_seconds * 1000000::BIGINT) AS distance
    FROM seen LEFT JOIN timetable plan
        ON plan.route_id = seen.route_id AND plan.stop_id = seen.stop_id
        AND '' NOT IN (plan.trip_id, plan.route_id, plan.stop_id)
        AND coalesce(seen.stop_sequence, 0) IN (0, plan.stop_sequence)
        AND abs(epoch_us(ingested_at) - epoch_us(scheduled_arrival) - delay_seconds * 1000000::BIGINT) <= 1800000000
)
SELECT route_id, stop_id, stop_sequence, delay_seconds, ingested_at,
    first(trip_id ORDER BY distance, trip_id, service_date) AS matched_trip_id,
    first(service_date ORDER BY distance, trip_id, service_date) AS service_date,
    count(DISTINCT (trip_id, service_date)) FILTER (trip_id IS NOT NULL) AS candidate_trips
FROM candidates
GROUP BY number, route_id, stop_id, stop_sequence, delay_seconds, ingested_at
