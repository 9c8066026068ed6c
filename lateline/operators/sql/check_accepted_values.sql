SELECT delay_category, count(*) AS n_records
FROM ({{operators/staged_rows}})
WHERE delay_category NOT IN ('on_time', 'minor', 'moderate', 'severe')
GROUP BY ALL
