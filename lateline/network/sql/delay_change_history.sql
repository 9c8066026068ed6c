WITH reports AS (
    SELECT trip_id, poll_date, stop_sequence, ingested_at, max(delay_seconds) AS delay_seconds
    FROM ({{operators/dated_rows}}) WHERE stop_sequence IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id, poll_date, stop_sequence ORDER BY ingested_at)
        - row_number() OVER (PARTITION BY trip_id, poll_date, stop_sequence, delay_seconds ORDER BY ingested_at)
        AS island
    FROM reports
), versions AS (
    SELECT trip_id, poll_date, stop_sequence, delay_seconds, count(*) AS reports, min(ingested_at) AS valid_from
    FROM islands GROUP BY 1, 2, 3, 4, island
)
SELECT trip_id, poll_date, stop_sequence, (row_number() OVER history)::INT AS version_number, delay_seconds,
    reports, valid_from, lead(valid_from) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY trip_id, poll_date, stop_sequence ORDER BY valid_from)
