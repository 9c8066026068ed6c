-- The hour mart of a relation called staged.
SELECT hour_of_day, observed AS total_stops, delayed AS delayed_stops, mean_minutes AS avg_delay_minutes,
    delayed_pct AS delay_rate_pct
FROM (SELECT hour(ingested_at)::INT AS hour_of_day, {{operators/mart_measures}} FROM staged GROUP BY 1)
ORDER BY hour_of_day NULLS LAST
