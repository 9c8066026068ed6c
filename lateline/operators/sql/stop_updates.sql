-- One row per stop update of the decoded feeds.
SELECT fetched_at, item.trip_update.trip AS trip, unnest(item.trip_update.stop_time_update) AS stop
FROM (SELECT fetched_at, unnest(entity) AS item FROM decoded_feeds)
