WITH arrivals AS (
    SELECT gateway_id, (epoch_us(received_at) - epoch_us(heartbeat)) / 1e6 AS delay,
           coalesce(abs(delay) <= 86400, false) AS usable,
           usable AND row_number() OVER (PARTITION BY gateway_id, heartbeat, usable ORDER BY delay) = 1
               AS beat
    FROM feed WHERE gateway_id IS NOT NULL
)
SELECT gateway_id, count(*) FILTER (beat) AS beats, count(*) FILTER (NOT usable) AS unusable,
       count(*) FILTER (usable AND NOT beat) AS repeated, count(*) FILTER (beat AND delay > 1800) AS late,
       median(delay) FILTER (beat) AS median_delay_seconds,
       quantile_cont(delay, 0.95) FILTER (beat) AS p95_delay_seconds
FROM arrivals GROUP BY gateway_id
