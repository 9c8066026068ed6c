SELECT snapshot_id, fetched_at, first(snapshot_id) OVER copies AS original_id,
    (epoch_us(fetched_at) - first(epoch_us(fetched_at)) OVER copies) // 1000000 AS stale_seconds,
    octet_length(content) AS content_bytes
FROM feed_snapshots
WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY content ORDER BY fetched_at, snapshot_id)
QUALIFY snapshot_id <> original_id
