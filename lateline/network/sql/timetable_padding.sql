SELECT from_stop_id, to_stop_id, (hour(ingested_at) // 3 * 3)::INT AS period_start_hour, count(gain) AS passages,
    list_sort(list(gain), 'ASC', 'NULLS LAST')[(50 * count(gain) + 99) // 100] AS p50_gain_seconds,
    list_sort(list(gain), 'ASC', 'NULLS LAST')[(85 * count(gain) + 99) // 100] AS p85_gain_seconds,
    count(*) - count(gain) AS zero_delay_passages
FROM ({{network/run_passages}})
GROUP BY 1, 2, 3
HAVING count(gain) >= 5
