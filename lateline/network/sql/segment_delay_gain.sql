SELECT from_stop_id, to_stop_id, count(*) AS passages, avg(gain) AS avg_gain_seconds,
    max(gain) AS max_gain_seconds, sum(greatest(gain, 0))::BIGINT AS lost_seconds
FROM ({{network/passages}})
GROUP BY ALL
