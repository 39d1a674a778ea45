WITH series AS (
    SELECT sensor, summary_id, reported_at, temperature, row_number() OVER in_order AS place,
           count(*) FILTER (temperature <= 60) OVER in_order AS run,
           lead(reported_at) OVER in_order AS next_at
    FROM daily WHERE temperature IS NOT NULL
    WINDOW in_order AS (PARTITION BY sensor ORDER BY reported_at, summary_id)
)
SELECT sensor, first(summary_id ORDER BY place) AS first_summary_id,
       list(reported_at ORDER BY place)[3] AS raised_at, last(next_at ORDER BY place) AS cleared_at,
       count(*) AS reports, max(temperature) AS peak_temperature
FROM series WHERE temperature > 60 GROUP BY sensor, run HAVING count(*) >= 3
