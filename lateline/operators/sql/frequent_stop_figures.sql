-- Every stop and route pair of the warehouse with at least ten staged rows.
SELECT stop_id, route_id, observed AS total_observations, mean_minutes AS avg_delay_minutes,
    max_minutes AS max_delay_minutes, severe AS severe_count, severe_pct AS severe_rate_pct
FROM (SELECT stop_id, route_id, {{operators/mart_measures}} FROM ({{operators/staged_rows}}) GROUP BY 1, 2)
WHERE observed >= 10
