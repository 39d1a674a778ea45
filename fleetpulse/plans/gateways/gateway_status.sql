SELECT gateway_id, facility_id, date_trunc('minute', heartbeat) - INTERVAL 3 HOUR AS last_heartbeat_at,
       if(heartbeat >= TIMESTAMP '2024-01-31 00:30', 'Sim', 'Não') AS connected
FROM registry
