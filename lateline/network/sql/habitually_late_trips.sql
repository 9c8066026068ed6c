WITH ends AS (
    SELECT trip_id, coalesce(arg_max(delay_seconds, stop_sequence) FILTER (delay_seconds <> 0), 0) AS seconds
    FROM ({{network/run_calls}})
    GROUP BY trip_id, run
)
SELECT trip_id, count(*) AS runs, count(*) FILTER (seconds > 60) AS late_runs,
    min(seconds) AS min_end_delay_seconds, avg(seconds) AS avg_end_delay_seconds
FROM ends
GROUP BY trip_id
HAVING runs >= 3 AND 4 * late_runs >= 3 * runs
