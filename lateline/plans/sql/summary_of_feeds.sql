-- The summary mart that the whole flow gives for snapshots with the content of decoded_feeds.
WITH bronze AS (SELECT *, {{operators/delay_category}} AS delay_category FROM ({{operators/feed_flatten}})),
staged AS (FROM ({{operators/silver_of_bronze}}) WHERE trip_id <> '')
{{operators/summary_of_staged}}
