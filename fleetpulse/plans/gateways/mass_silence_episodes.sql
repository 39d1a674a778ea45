WITH stops AS (
    SELECT facility_id, last_signal_at AS stopped_at, explained,
           lag(last_signal_at) OVER (PARTITION BY facility_id ORDER BY last_signal_at) AS previous
    FROM diagnosed WHERE silent AND last_signal_at IS NOT NULL
),
episodes AS (
    SELECT *, count(*) FILTER (stopped_at > previous + INTERVAL 60 MINUTE)
                  OVER (PARTITION BY facility_id ORDER BY stopped_at) AS episode
    FROM stops
)
SELECT facility_id, min(stopped_at) AS first_signal_at, max(stopped_at) AS last_signal_at,
       count(*) AS positions, count(*) FILTER (explained) AS explained
FROM episodes GROUP BY facility_id, episode HAVING count(*) >= 3
