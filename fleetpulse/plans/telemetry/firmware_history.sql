WITH steps AS (
    SELECT *, firmware IS DISTINCT FROM lag(firmware)
                  OVER (PARTITION BY sensor ORDER BY reported_at, summary_id) AS changed
    FROM daily WHERE firmware IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY sensor ORDER BY reported_at, summary_id) AS period
    FROM steps
)
SELECT sensor, period, firmware, min(reported_at) AS valid_from,
       lead(min(reported_at)) OVER (PARTITION BY sensor ORDER BY period) AS valid_to, count(*) AS reports,
       period > min(period) OVER (PARTITION BY sensor, firmware) AS is_return
FROM numbered GROUP BY sensor, period, firmware
