WITH RECURSIVE heard AS (
    SELECT DISTINCT sensor, gateway_id FROM reports WHERE sensor IS NOT NULL AND gateway_id IS NOT NULL
),
linked AS (SELECT DISTINCT a.gateway_id, b.gateway_id AS other FROM heard a JOIN heard b USING (sensor)),
reached AS (
    SELECT * FROM linked
    UNION
    SELECT reached.gateway_id, linked.other FROM reached JOIN linked ON linked.gateway_id = reached.other
)
SELECT reached.gateway_id, min(other) AS zone, count(DISTINCT other) AS zone_gateways,
       count(DISTINCT sensor) AS zone_sensors
FROM reached JOIN heard ON heard.gateway_id = other GROUP BY reached.gateway_id
