WITH weeks AS (
    SELECT date_trunc('week', poll_date)::DATE AS week_start, route_id, count(*) AS observations,
        sum(delay_seconds) / count(*) AS avg_delay_seconds
    FROM ({{operators/dated_rows}}) GROUP BY ALL HAVING count(*) >= 10
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY avg_delay_seconds DESC)::INT AS delay_rank FROM weeks
)
SELECT own.*, earlier.delay_rank AS previous_rank, earlier.delay_rank - own.delay_rank AS places_worse
FROM ranked own LEFT JOIN ranked earlier
    ON own.route_id = earlier.route_id AND own.week_start = earlier.week_start + 7
