-- Silver, without processed_at, of a relation called bronze.
SELECT trip_id, {{operators/cleaned_route}} AS route_id, trim(stop_id, ' ') AS stop_id, stop_sequence,
    delay_seconds, round(delay_seconds / 60, 2) AS delay_minutes, delay_category,
    delay_seconds > 60 AS is_delayed, {{operators/parsed_poll_time}} AS ingested_at
FROM bronze
WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL
    AND delay_seconds BETWEEN -3600 AND 7200
