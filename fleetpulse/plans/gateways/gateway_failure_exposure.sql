WITH usable AS (
    SELECT DISTINCT position_id, gateway_id
    FROM live JOIN reports USING (sensor) JOIN registry USING (gateway_id)
    WHERE NOT silent AND heartbeat >= TIMESTAMP '2024-01-31 00:30'
)
SELECT gateway_id, count(*) AS reachable, count(*) FILTER (routes = 1) AS stranded,
       stranded / reachable AS stranded_share
FROM (SELECT *, count(*) OVER (PARTITION BY position_id) AS routes FROM usable)
GROUP BY gateway_id
