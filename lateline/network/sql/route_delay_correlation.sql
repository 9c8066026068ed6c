WITH used AS (FROM ({{operators/dated_rows}}) WHERE route_id <> '' AND stop_id <> ''),
served AS (SELECT DISTINCT route_id, stop_id FROM used),
series AS (
    SELECT route_id, date_trunc('hour', ingested_at) AS hour_start, sum(delay_seconds) / count(*) AS mean
    FROM used GROUP BY ALL
), pairs AS (
    SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS shared_stops
    FROM served a JOIN served b ON a.stop_id = b.stop_id AND a.route_id < b.route_id GROUP BY ALL
), together AS (
    SELECT route_a, route_b, count(*) AS hours,
        CASE WHEN count(*) >= 3 AND count(DISTINCT a.mean) > 1 AND count(DISTINCT b.mean) > 1
             THEN corr(a.mean, b.mean) END AS correlation
    FROM pairs JOIN series a ON a.route_id = route_a
        JOIN series b ON b.route_id = route_b AND a.hour_start = b.hour_start
    GROUP BY route_a, route_b
)
SELECT route_a, route_b, shared_stops, coalesce(hours, 0) AS shared_hours, correlation
FROM pairs LEFT JOIN together USING (route_a, route_b)
