WITH closed AS (
    SELECT lookups.name AS asset_type, diagnostic,
           (epoch_us(closed_at) - epoch_us(created_at)) / 3600e6 AS taken
    FROM tickets JOIN diagnoses USING (occurrence_id) JOIN assets USING (asset_id)
    LEFT JOIN lookups ON kind = 'asset_type' AND lookup_id = asset_type_id
    WHERE deleted_at IS NULL AND closed_at >= created_at
)
SELECT asset_type, diagnostic, count(*) AS tickets, avg(taken) AS mean_hours, median(taken) AS median_hours,
       quantile_cont(taken, 0.9) AS p90_hours, count(*) FILTER (taken > 120) AS over_five_days
FROM closed GROUP BY asset_type, diagnostic
