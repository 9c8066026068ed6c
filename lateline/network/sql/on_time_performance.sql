SELECT date_trunc('week', poll_date)::DATE AS week_start, route_id, count(*) AS calls,
    count(*) FILTER (delay_seconds < -60) AS early_calls,
    count(*) FILTER (delay_seconds BETWEEN -60 AND 300 AND delay_seconds <> 0) AS on_time_calls,
    count(*) FILTER (delay_seconds > 300) AS late_calls,
    count(*) FILTER (delay_seconds = 0) AS zero_delay_calls,
    100 * on_time_calls / nullif(calls - zero_delay_calls, 0) AS on_time_pct
FROM ({{network/run_calls}})
GROUP BY 1, 2
