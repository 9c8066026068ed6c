WITH calls AS (
    SELECT *, stop_sequence > min(stop_sequence) OVER trip AS alights,
        stop_sequence < max(stop_sequence) OVER trip AS boards
    FROM ({{timetable/actual_stop_times}})
    WINDOW trip AS (PARTITION BY trip_id, service_date)
    QUALIFY route_id <> '' AND stop_id <> ''
), chosen AS (
    SELECT a.stop_id, a.route_id AS from_route_id, b.route_id AS to_route_id,
        b.actual_arrival < a.actual_arrival + INTERVAL 2 MINUTE AS is_missed
    FROM calls a JOIN calls b ON a.stop_id = b.stop_id AND a.route_id <> b.route_id
    WHERE a.alights AND b.boards
        AND b.scheduled_arrival BETWEEN a.scheduled_arrival + INTERVAL 2 MINUTE
            AND a.scheduled_arrival + INTERVAL 30 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY a.trip_id, a.service_date, a.stop_sequence, b.route_id
        ORDER BY b.scheduled_arrival, b.trip_id, b.service_date, b.stop_sequence
    ) = 1
)
SELECT stop_id, from_route_id, to_route_id, count(*) AS connections, count(is_missed) AS measured,
    count(*) FILTER (is_missed) AS missed, 100 * missed / nullif(measured, 0) AS missed_pct
FROM chosen
GROUP BY 1, 2, 3
