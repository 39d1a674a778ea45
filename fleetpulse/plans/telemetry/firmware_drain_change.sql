WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY reported_at, summary_id)
            - row_number() OVER (PARTITION BY sensor, firmware ORDER BY reported_at, summary_id) AS island
    FROM daily WHERE firmware IS NOT NULL
),
upgrades AS (
    SELECT lag(firmware) OVER adopted AS from_firmware, firmware AS to_firmware,
           lag(avg(consumption)) OVER adopted AS was, avg(consumption) AS became
    FROM islands GROUP BY sensor, firmware, island
    WINDOW adopted AS (PARTITION BY sensor ORDER BY min((reported_at, summary_id)))
)
SELECT from_firmware, to_firmware, count(*) AS changes, avg(was) AS drain_before, avg(became) AS drain_after,
       CASE WHEN stddev(became - was) > 1e-12
            THEN avg(became - was) / (stddev(became - was) / sqrt(count(*))) END AS t_statistic
FROM upgrades WHERE became - was IS NOT NULL GROUP BY from_firmware, to_firmware
