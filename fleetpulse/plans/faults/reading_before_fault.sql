WITH mounted AS (
    SELECT asset_id, summary_id, sensor, reported_at, temperature
    FROM daily JOIN boards ON activator_id = sensor WHERE temperature IS NOT NULL
)
SELECT occurrence_id, tickets.asset_id, summary_id, sensor, reported_at, temperature
FROM tickets LEFT JOIN mounted
    ON mounted.asset_id = tickets.asset_id
        AND reported_at BETWEEN created_at - INTERVAL 72 HOUR AND created_at
WHERE tickets.asset_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY occurrence_id ORDER BY reported_at DESC, summary_id DESC) = 1
