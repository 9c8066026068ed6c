SELECT CASE grouping(route_id, stop_id, hour_of_day)
        WHEN 7 THEN 'network' WHEN 3 THEN 'route' WHEN 6 THEN 'hour' WHEN 2 THEN 'route_hour' ELSE 'route_stop'
    END AS level,
    route_id, stop_id, hour_of_day, count(*) AS observations, count(DISTINCT trip_id) AS trips,
    count(*) FILTER (is_delayed) AS delayed_count, count(*) FILTER (delay_category = 'severe') AS severe_count,
    avg(delay_seconds) AS avg_delay_seconds
FROM (SELECT *, hour(ingested_at)::INT AS hour_of_day FROM silver_observations WHERE trip_id <> '')
GROUP BY GROUPING SETS ((), (route_id), (hour_of_day), (route_id, hour_of_day), (route_id, stop_id))
HAVING count(*) > 0
