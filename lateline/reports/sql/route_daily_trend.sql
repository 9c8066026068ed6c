WITH days AS (
    SELECT route_id, poll_date, count(*) AS observations, count(*) FILTER (is_delayed) AS delayed
    FROM ({{operators/dated_rows}}) GROUP BY ALL
)
SELECT own.route_id, own.poll_date, own.observations, 100 * own.delayed / own.observations AS delay_rate_pct,
    (sum(other.observations) FILTER (own.poll_date - other.poll_date < 7))::BIGINT AS observations_7d,
    100 * sum(other.delayed) FILTER (own.poll_date - other.poll_date < 7) / observations_7d AS delay_rate_7d_pct,
    max(100 * other.delayed / other.observations) FILTER (own.poll_date - other.poll_date = 7)
        AS rate_week_before_pct
FROM days own JOIN days other
    ON own.route_id = other.route_id AND own.poll_date - other.poll_date BETWEEN 0 AND 7
GROUP BY own.route_id, own.poll_date, own.observations, own.delayed
