WITH measured AS (FROM ({{operators/staged_rows}}) WHERE delay_seconds IS NOT NULL),
compared (column_name, stored_value, expected_value) AS (
    SELECT 'delay_minutes', delay_minutes::VARCHAR, round(delay_seconds / 60, 2)::VARCHAR FROM measured
        WHERE delay_minutes IS DISTINCT FROM round(delay_seconds / 60, 2)
    UNION ALL SELECT 'delay_category', delay_category, {{operators/delay_category}} FROM measured
    UNION ALL SELECT 'is_delayed', is_delayed::VARCHAR, (delay_seconds > 60)::VARCHAR FROM measured
)
SELECT *, count(*) AS n_records FROM compared WHERE stored_value IS DISTINCT FROM expected_value GROUP BY ALL
