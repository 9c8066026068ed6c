WITH staging AS ({{operators/staged_rows}}),
routes AS ({{operators/mart_delay_by_route}}),
hours AS ({{operators/mart_delay_by_hour}}),
stops AS ({{operators/mart_worst_stops}}),
outcomes (model, column_name, check_name, severity, failures) AS (
    SELECT 'staging_view', 'trip_id', 'not_null', 'error', count(*) - count(trip_id) FROM staging
    UNION ALL SELECT 'staging_view', 'route_id', 'not_null', 'error', count(*) - count(route_id) FROM staging
    UNION ALL SELECT 'staging_view', 'stop_id', 'not_null', 'error', count(*) - count(stop_id) FROM staging
    UNION ALL SELECT 'staging_view', 'delay_category', 'not_null', 'error', count(*) - count(delay_category)
        FROM staging
    UNION ALL SELECT 'staging_view', 'delay_category', 'accepted_values', 'warn', count(DISTINCT delay_category)
        FROM staging WHERE delay_category NOT IN ('on_time', 'minor', 'moderate', 'severe')
    UNION ALL SELECT 'mart_delay_by_route', 'route_id', 'not_null', 'error', count(*) - count(route_id)
        FROM routes
    UNION ALL SELECT 'mart_delay_by_route', 'route_id', 'unique', 'error', count(*)
        FROM (SELECT 1 FROM routes GROUP BY route_id HAVING count(route_id) > 1)
    UNION ALL SELECT 'mart_delay_by_hour', 'hour_of_day', 'not_null', 'error', count(*) - count(hour_of_day)
        FROM hours
    UNION ALL SELECT 'mart_delay_by_hour', 'hour_of_day', 'unique', 'error', count(*)
        FROM (SELECT 1 FROM hours GROUP BY hour_of_day HAVING count(hour_of_day) > 1)
    UNION ALL SELECT 'mart_worst_stops', 'stop_id', 'not_null', 'error', count(*) - count(stop_id) FROM stops
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM outcomes
