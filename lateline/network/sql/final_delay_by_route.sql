WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY trip_id, poll_date, stop_sequence ORDER BY ingested_at DESC, delay_seconds DESC, route_id DESC
    ) = 1 AS is_final
    FROM ({{operators/located_rows}})
)
SELECT route_id, count(*) FILTER (is_final) AS calls, avg(delay_seconds) FILTER (is_final) AS final_avg_seconds,
    100 * avg((delay_seconds > 60)::INT) FILTER (is_final) AS final_rate_pct, count(*) AS observations,
    avg(delay_seconds) AS polled_avg_seconds, 100 * avg((delay_seconds > 60)::INT) AS polled_rate_pct
FROM marked
GROUP BY route_id
HAVING calls > 0
