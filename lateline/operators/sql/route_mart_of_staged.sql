-- The route mart of a relation called staged.
SELECT route_id, observed AS total_stops, delayed AS delayed_stops, mean_minutes AS avg_delay_minutes,
    max_minutes AS max_delay_minutes, delayed_pct AS delay_rate_pct,
    severe AS severe_count, moderate AS moderate_count, minor AS minor_count
FROM (SELECT route_id, {{operators/mart_measures}} FROM staged GROUP BY route_id)
ORDER BY avg_delay_minutes DESC NULLS LAST, route_id
