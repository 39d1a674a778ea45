SELECT position_id, summaries.gateway_id,
       CASE WHEN summaries.gateway_id IS NULL THEN 'no_gateway'
            WHEN count(registry.gateway_id) = 0 THEN 'unregistered'
            WHEN max(heartbeat) IS NULL THEN 'no_heartbeat'
            WHEN max(heartbeat) >= TIMESTAMP '2024-01-31 00:30' THEN 'online'
            WHEN date_trunc('minute', max(heartbeat)) - INTERVAL 3 HOUR
                 BETWEEN last_signal_at - INTERVAL 12 HOUR AND last_signal_at + INTERVAL 12 HOUR
            THEN 'stopped_together' ELSE 'stopped_apart' END AS verdict
FROM live LEFT JOIN summaries USING (sensor) LEFT JOIN registry ON registry.gateway_id = summaries.gateway_id
WHERE silent GROUP BY position_id, summaries.gateway_id, last_signal_at
