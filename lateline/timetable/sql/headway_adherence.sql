WITH calls AS (
    SELECT *, lead(stop_id) OVER (PARTITION BY trip_id, service_date ORDER BY stop_sequence) AS next_stop_id
    FROM ({{timetable/actual_stop_times}})
), turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY route_id, stop_id, next_stop_id, service_date ORDER BY scheduled_arrival, trip_id, stop_sequence
    ) AS turn
    FROM calls
    WHERE stop_id <> '' AND next_stop_id <> ''
), gaps AS (
    SELECT route_id, date_sub('second', a.scheduled_arrival, b.scheduled_arrival) AS planned,
        planned BETWEEN 1 AND 3599 AS is_headway,
        CASE WHEN is_headway THEN date_sub('second', a.actual_arrival, b.actual_arrival) END AS actual
    FROM turns a JOIN turns b USING (route_id, stop_id, next_stop_id, service_date)
    WHERE b.turn = a.turn + 1
)
SELECT route_id, count(*) FILTER (is_headway) AS headways, count(*) FILTER (NOT is_headway) AS other_gaps,
    count(actual) AS measured, count(*) FILTER (actual < 0.5 * planned) AS bunched,
    count(*) FILTER (actual > 1.5 * planned) AS gapped,
    avg(planned) FILTER (actual IS NOT NULL) AS avg_planned_seconds,
    avg(abs(actual - planned)) AS avg_deviation_seconds,
    100 * (measured - bunched - gapped) / nullif(measured, 0) AS kept_pct
FROM (SELECT DISTINCT route_id FROM calls) LEFT JOIN gaps USING (route_id)
GROUP BY route_id
