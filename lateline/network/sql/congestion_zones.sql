WITH RECURSIVE slow AS (
    SELECT from_stop_id AS a, to_stop_id AS b, sum(gain) AS gain
    FROM ({{network/passages}}) GROUP BY 1, 2 HAVING count(*) >= 3 AND avg(gain) >= 30
), links AS (
    SELECT * FROM (SELECT a, b FROM slow UNION SELECT b, a FROM slow)
), connected (a, b) AS (
    SELECT a, a FROM links UNION SELECT connected.a, links.b FROM connected JOIN links ON connected.b = links.a
), members AS (
    SELECT a AS stop_id, min(b) AS zone_id FROM connected GROUP BY a
), zones AS (
    SELECT zone_id, sum(gain)::BIGINT AS zone_gain_seconds FROM slow JOIN members ON a = stop_id GROUP BY zone_id
)
SELECT stop_id, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_stops, zone_gain_seconds
FROM members JOIN zones USING (zone_id)
