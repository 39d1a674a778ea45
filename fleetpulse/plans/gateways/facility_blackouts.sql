SELECT facility_id, heartbeat + INTERVAL 30 MINUTE AS started_at,
       lead(heartbeat) OVER (PARTITION BY facility_id ORDER BY heartbeat) AS ended_at,
       epoch_ms(coalesce(ended_at, TIMESTAMP '2024-01-31 01:00')) - epoch_ms(started_at) AS duration_ms
FROM feed
WHERE facility_id IS NOT NULL
  AND heartbeat BETWEEN TIMESTAMP '2024-01-30 01:00' AND TIMESTAMP '2024-01-31 01:00'
QUALIFY duration_ms > 0
