WITH used AS (FROM silver_observations WHERE trip_id <> ''),
routes AS (SELECT route_id, avg(delay_seconds) AS route_avg_seconds FROM used GROUP BY ALL),
pairs AS (
    SELECT route_id, stop_id, count(*) AS observations, sum(delay_seconds) / count(*) AS avg_delay_seconds
    FROM used GROUP BY ALL HAVING count(*) >= 10
)
SELECT route_id, row_number() OVER (PARTITION BY route_id ORDER BY avg_delay_seconds DESC, stop_id)::INT AS place,
    stop_id, observations, avg_delay_seconds, route_avg_seconds
FROM pairs JOIN routes USING (route_id)
QUALIFY place <= 3
