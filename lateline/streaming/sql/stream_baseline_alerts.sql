WITH baseline AS (
    SELECT route_id, hour(ingested_at) AS hour_of_day, avg(delay_seconds) AS baseline_seconds
    FROM ({{operators/dated_rows}}) GROUP BY ALL
), hours AS (
    SELECT route_id, date_trunc('hour', ingested_at) AS hour_start, hour(ingested_at) AS hour_of_day,
        count(*) AS observations, avg(delay_seconds) AS avg_delay_seconds
    FROM ({{operators/cleaned_bronze}}) WHERE trip_id <> '' GROUP BY ALL
)
SELECT route_id, hour_start, observations, avg_delay_seconds, baseline_seconds
FROM hours JOIN baseline USING (route_id, hour_of_day)
WHERE observations >= 10 AND avg_delay_seconds - baseline_seconds > 300
