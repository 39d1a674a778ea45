SELECT summary_id, reports.gateway_id, reported_at, count(DISTINCT heartbeat) AS beats,
       max(heartbeat) AS last_beat_at
FROM reports LEFT JOIN feed
    ON feed.gateway_id = reports.gateway_id
        AND heartbeat BETWEEN reported_at - INTERVAL 30 MINUTE AND reported_at
WHERE reports.gateway_id IS NOT NULL AND reported_at >= TIMESTAMP '2024-01-30 01:30'
GROUP BY summary_id, reports.gateway_id, reported_at
