WITH spans AS (
    SELECT occurrence_id, asset_id, epoch_us(created_at) AS since,
           epoch_us(least(closed_at, TIMESTAMP '2024-01-31 01:00')) AS till
    FROM tickets WHERE asset_id IS NOT NULL AND till > since
),
starts AS (
    SELECT DISTINCT asset_id, since AS episode FROM spans s
    WHERE NOT EXISTS (FROM spans o WHERE o.asset_id = s.asset_id AND o.since < s.since AND o.till >= s.since)
),
episodes AS (
    SELECT spans.asset_id, count(*) AS merged, (max(till) - episode) / 3600e6 AS length,
           (lead(episode) OVER (PARTITION BY spans.asset_id ORDER BY episode) - max(till)) / 3600e6 AS pause
    FROM spans ASOF JOIN starts ON starts.asset_id = spans.asset_id AND since >= episode
    GROUP BY spans.asset_id, episode
)
SELECT asset_id, sum(merged)::BIGINT AS tickets, count(*) AS episodes, sum(length) AS fault_hours,
       max(length) AS longest_hours, avg(pause) AS mean_hours_between
FROM episodes GROUP BY asset_id
