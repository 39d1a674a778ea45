WITH beats AS (
    SELECT *, lag(heartbeat) OVER (PARTITION BY gateway_id ORDER BY heartbeat) AS previous
    FROM (SELECT DISTINCT gateway_id, heartbeat FROM feed
        WHERE gateway_id IS NOT NULL AND heartbeat IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (heartbeat > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY gateway_id ORDER BY heartbeat) AS breaks
    FROM beats
)
SELECT gateway_id, min(heartbeat) AS first_beat_at, max(heartbeat) AS last_beat_at, count(*) AS beats
FROM numbered GROUP BY gateway_id, breaks
