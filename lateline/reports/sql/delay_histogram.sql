SELECT *, (sum(observations) OVER (ORDER BY upper_minute))::BIGINT AS cumulative_observations,
    100 * cumulative_observations / sum(observations) OVER () AS within_pct
FROM (
    SELECT ceil(delay_seconds / 60)::INT AS upper_minute, count(*) AS observations
    FROM silver_observations WHERE trip_id <> '' GROUP BY ALL
)
