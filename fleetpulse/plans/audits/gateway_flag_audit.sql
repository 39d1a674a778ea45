WITH checked AS (
    SELECT position_id, gateway_id,
           unnest(['isGatewayOnFacility', 'isGatewayConnected']) AS flag,
           unnest([gateway_on_facility, gateway_online]) AS claim,
           unnest([bool_or(registry.facility_id = live.facility_id),
                   bool_or(heartbeat >= TIMESTAMP '2024-01-31 00:30')]) AS truth
    FROM live JOIN summaries USING (sensor) JOIN registry USING (gateway_id)
    GROUP BY position_id, gateway_id, gateway_on_facility, gateway_online
)
SELECT position_id, flag, gateway_id, claim = 'true' AS claimed
FROM checked WHERE claim = if(truth, 'false', 'true')
