WITH lags AS (
    SELECT date_trunc('hour', polled_at) AS hour_start,
        (epoch_us(kafka_timestamp) - epoch_us(polled_at)) / 1e6 AS lag_seconds
    FROM (SELECT kafka_timestamp, {{operators/parsed_poll_time}} AS polled_at FROM bronze_observations)
    WHERE polled_at IS NOT NULL
)
SELECT hour_start, count(*) AS row_count, count(*) FILTER (lag_seconds > 30) AS slow_rows,
    list_sort(list(lag_seconds))[(50 * count(*) + 99) // 100] AS p50_lag_seconds,
    list_sort(list(lag_seconds))[(99 * count(*) + 99) // 100] AS p99_lag_seconds,
    max(lag_seconds) AS max_lag_seconds
FROM lags
GROUP BY hour_start
