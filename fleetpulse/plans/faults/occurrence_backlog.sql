WITH used AS (
    SELECT facility_id, (created_at - INTERVAL 3 HOUR)::DATE AS opened_on,
           (closed_at - INTERVAL 3 HOUR)::DATE AS closed_on
    FROM tickets JOIN assets USING (asset_id)
    WHERE deleted_at IS NULL AND facility_id IS NOT NULL AND coalesce(closed_at, created_at) >= created_at
),
days AS (SELECT DISTINCT facility_id, unnest([opened_on, closed_on]) AS activity_day FROM used)
SELECT facility_id, activity_day, count(*) FILTER (opened_on = activity_day) AS opened,
       count(*) FILTER (closed_on = activity_day) AS closed,
       count(*) FILTER (opened_on <= activity_day AND (closed_on IS NULL OR closed_on > activity_day))
           AS backlog
FROM days JOIN used USING (facility_id) WHERE activity_day IS NOT NULL GROUP BY facility_id, activity_day
