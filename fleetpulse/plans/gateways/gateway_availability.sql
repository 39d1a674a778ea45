WITH covers AS (
    SELECT gateway_id, epoch_ms(heartbeat) - epoch_ms(TIMESTAMP '2024-01-30 01:00') AS beat,
           least(greatest(beat, 0), 86400000) AS since,
           least(greatest(beat + 1800000, 0), 86400000) AS till
    FROM feed WHERE gateway_id IS NOT NULL AND heartbeat IS NOT NULL
),
followed AS (
    SELECT *, lead(since, 1, 86400000) OVER (PARTITION BY gateway_id ORDER BY beat) AS next_since FROM covers
)
SELECT gateway_id, sum(least(till, next_since) - since)::BIGINT AS online_ms,
       online_ms / 86400000 AS availability,
       greatest(min(since), max(next_since - till)) AS longest_offline_ms
FROM followed GROUP BY gateway_id
