WITH grid AS (
    SELECT (range // 24 + 1)::INT AS day_of_week, (range % 24)::INT AS local_hour FROM range(168)
), placed AS (
    SELECT *, timezone('Europe/Lisbon', timezone('UTC', ingested_at)) AS local_time,
        isodow(local_time) AS day_of_week, hour(local_time) AS local_hour
    FROM ({{operators/dated_rows}})
)
SELECT day_of_week, local_hour, count(trip_id) AS observations, count(*) FILTER (is_delayed) AS delayed_count,
    100 * delayed_count / nullif(observations, 0) AS delay_rate_pct, avg(delay_seconds) AS avg_delay_seconds
FROM grid LEFT JOIN placed USING (day_of_week, local_hour)
GROUP BY day_of_week, local_hour
