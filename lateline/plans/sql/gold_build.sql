SELECT 'staging_view' AS model, 'view' AS kind, count(*) AS row_count, count(*) AS observations
FROM ({{operators/staged_rows}})
UNION ALL SELECT 'mart_delay_by_route', 'table', count(*), coalesce(sum(total_stops), 0)::BIGINT
FROM ({{operators/mart_delay_by_route}})
UNION ALL SELECT 'mart_delay_by_hour', 'table', count(*), coalesce(sum(total_stops), 0)::BIGINT
FROM ({{operators/mart_delay_by_hour}})
UNION ALL SELECT 'mart_worst_stops', 'table', count(*), coalesce(sum(total_observations), 0)::BIGINT
FROM ({{operators/mart_worst_stops}})
UNION ALL SELECT 'mart_delay_summary', 'table', count(*), sum(total_records)::BIGINT
FROM ({{operators/mart_delay_summary}})
