{{operators/frequent_stop_figures}}
ORDER BY avg_delay_minutes DESC NULLS LAST, stop_id, route_id
LIMIT 100
