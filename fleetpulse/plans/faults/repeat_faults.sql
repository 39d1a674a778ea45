WITH RECURSIVE repeats AS (
    SELECT occurrence_id, diagnostic, asset_id, lag(occurrence_id) OVER history AS previous_id,
           epoch_us(created_at) - epoch_us(lag(closed_at) OVER history) AS gap
    FROM tickets JOIN diagnoses USING (occurrence_id)
    WHERE asset_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW history AS (PARTITION BY asset_id, diagnostic ORDER BY created_at, occurrence_id)
    QUALIFY gap BETWEEN 0 AND 720 * 3600e6
),
ancestors AS (
    SELECT occurrence_id, diagnostic, previous_id AS ancestor FROM repeats
    UNION ALL
    SELECT a.occurrence_id, a.diagnostic, r.previous_id
    FROM ancestors a JOIN repeats r ON r.occurrence_id = a.ancestor AND r.diagnostic = a.diagnostic
)
SELECT occurrence_id, diagnostic, asset_id, previous_id, gap // 1000000 AS gap_seconds,
       count(*) AS repeat_number
FROM repeats JOIN ancestors USING (occurrence_id, diagnostic) GROUP BY ALL
