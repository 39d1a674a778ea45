WITH RECURSIVE choices AS (
    SELECT DISTINCT facility_id, 0 AS step, NULL::TIMESTAMP AS outage_at, 0::BIGINT AS gained,
           []::BIGINT[] AS taken
    FROM explanations
    UNION ALL
    SELECT facility_id, step + 1, e.outage_at, count(*), taken || list(position_id)
    FROM choices JOIN explanations e USING (facility_id)
    WHERE step < 5 AND NOT list_contains(taken, position_id)
    GROUP BY facility_id, step, taken, e.outage_at
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY count(*) DESC, e.outage_at) = 1
)
SELECT facility_id, step, outage_at, gained, len(taken) AS covered FROM choices WHERE step > 0
