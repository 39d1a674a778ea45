WITH stored AS (
    SELECT * FROM registry WHERE gateway_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gateway_id ORDER BY heartbeat DESC, facility_id DESC) = 1
),
fed AS (
    SELECT * FROM feed WHERE gateway_id IS NOT NULL AND heartbeat IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gateway_id ORDER BY heartbeat DESC, received_at DESC, facility_id DESC) = 1
),
merged AS (
    SELECT gateway_id, stored AS was, fed AS latest,
           CASE WHEN stored.gateway_id IS NULL THEN 'inserted'
                WHEN fed.heartbeat > coalesce(stored.heartbeat, '-infinity') THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM stored FULL JOIN fed USING (gateway_id)
)
SELECT gateway_id, if(change = 'unchanged', was.facility_id, latest.facility_id) AS facility_id,
       if(change = 'unchanged', was.heartbeat, latest.heartbeat) AS heartbeat_at, change
FROM merged
