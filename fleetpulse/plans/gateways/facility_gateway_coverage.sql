WITH counted AS (
    SELECT facility_id, count(position_id) AS positions, count(DISTINCT gateway_id) AS gateways,
           count(DISTINCT gateway_id) FILTER (heartbeat >= TIMESTAMP '2024-01-31 00:30') AS online_gateways
    FROM (SELECT facility_id, position_id FROM live
          UNION ALL BY NAME
          SELECT * FROM registry WHERE gateway_id IS NOT NULL AND facility_id IS NOT NULL)
    GROUP BY facility_id
)
SELECT *, CASE WHEN positions = 0 THEN 'no_sensors' WHEN gateways = 0 THEN 'no_gateway'
               WHEN online_gateways = 0 THEN 'all_offline' WHEN online_gateways = gateways THEN 'all_online'
               ELSE 'partly_offline' END AS state,
       positions / nullif(online_gateways, 0) AS positions_per_gateway
FROM counted
