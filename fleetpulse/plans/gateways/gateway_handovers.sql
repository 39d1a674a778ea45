WITH steps AS (
    SELECT sensor, reported_at, lag(gateway_id) OVER series AS from_gateway, gateway_id AS to_gateway,
           lead(gateway_id) OVER series AS next_gateway
    FROM daily WHERE gateway_id IS NOT NULL
    WINDOW series AS (PARTITION BY sensor ORDER BY reported_at, summary_id)
)
SELECT from_gateway, to_gateway, count(*) AS handovers, count(DISTINCT sensor) AS sensors,
       count(*) FILTER (next_gateway = from_gateway) AS bounces, max(reported_at) AS last_handover_at
FROM steps WHERE from_gateway <> to_gateway GROUP BY from_gateway, to_gateway
