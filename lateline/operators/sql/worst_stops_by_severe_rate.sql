{{operators/frequent_stop_figures}}
ORDER BY severe_rate_pct DESC, stop_id, route_id
LIMIT 100
