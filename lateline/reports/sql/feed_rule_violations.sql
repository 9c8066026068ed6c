WITH updates AS (
    SELECT feed_id, item.trip_update.trip.trip_id AS trip_id, coalesce(item.trip_update.stop_time_update, []) AS stops,
        [stop.stop_sequence FOR stop IN stops IF stop.stop_sequence IS NOT NULL] AS numbers,
        [stop.arrival.time FOR stop IN stops IF stop.arrival.time IS NOT NULL] AS times
    FROM (SELECT feed_id, unnest(entity) AS item FROM decoded_feeds)
    WHERE item.trip_update IS NOT NULL
), polls AS (
    SELECT feed_id, fetched_at::DATE AS poll_date, count(stops) AS sent,
        count(stops) FILTER (coalesce(trip_id, '') = '') AS trip_not_named,
        count(*) FILTER (len(stops) = 0) AS no_stop_updates,
        count(*) FILTER (true IN [coalesce(s.stop_id, '') = '' AND s.stop_sequence IS NULL FOR s IN stops])
            AS stop_not_named,
        count(*) FILTER (true IN [
            coalesce(s.arrival.delay, s.arrival.time, s.departure.delay, s.departure.time) IS NULL FOR s IN stops
        ]) AS stop_without_prediction,
        count(*) FILTER (true IN [s.departure.time < s.arrival.time FOR s IN stops]) AS departs_before_arriving,
        count(*) FILTER (true IN [s.arrival.delay NOT BETWEEN -3600 AND 7200 FOR s IN stops]) AS implausible_delay,
        count(*) FILTER (true IN [numbers[i + 1] <= numbers[i] FOR i IN range(1, len(numbers))])
            AS sequence_does_not_rise,
        count(*) FILTER (true IN [times[i + 1] < times[i] FOR i IN range(1, len(times))]) AS arrivals_go_back,
        count(nullif(trip_id, '')) - count(DISTINCT nullif(trip_id, '')) AS trip_listed_again
    FROM decoded_feeds LEFT JOIN updates USING (feed_id)
    GROUP BY 1, 2
)
SELECT poll_date, rule, sum(sent)::BIGINT AS trip_updates, sum(broken)::BIGINT AS violations,
    count(*) FILTER (broken > 0) AS polls_affected
FROM polls UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (feed_id, poll_date, sent))))
GROUP BY ALL
