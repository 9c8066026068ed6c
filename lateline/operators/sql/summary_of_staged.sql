-- The summary mart of a relation called staged.
SELECT observed AS total_records, total_trips, total_routes, total_stops,
    mean_minutes AS overall_avg_delay_minutes, delayed AS total_delayed, severe AS total_severe,
    moderate AS total_moderate, minor AS total_minor, delayed_pct AS overall_delay_rate_pct
FROM (
    SELECT count(DISTINCT trip_id) AS total_trips, count(DISTINCT route_id) AS total_routes,
        count(DISTINCT stop_id) AS total_stops, {{operators/mart_measures}}
    FROM staged
)
