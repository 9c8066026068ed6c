WITH days AS (
    SELECT route_id, poll_date, count(*) AS observations, sum(delay_seconds) / count(*) AS avg_delay_seconds
    FROM ({{operators/dated_rows}}) GROUP BY ALL
), usual AS (
    SELECT *, median(avg_delay_seconds) OVER (PARTITION BY route_id) AS usual_seconds FROM days
), spread AS (
    SELECT *, median(abs(avg_delay_seconds - usual_seconds)) OVER (PARTITION BY route_id) AS spread_seconds
    FROM usual
)
SELECT *, spread_seconds > 0 AND avg_delay_seconds - usual_seconds > 5 * spread_seconds AS is_anomaly FROM spread
