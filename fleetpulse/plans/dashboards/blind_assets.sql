SELECT a.asset_id, a.facility_id, if(count(position_id) = 0, 'unmonitored', 'all_silent') AS state,
       count(position_id) AS positions, max(last_signal_at) AS last_signal_at,
       (SELECT count(*) FROM tickets t WHERE t.asset_id = a.asset_id AND closed_at IS NULL) AS open_faults
FROM assets a
JOIN facilities USING (facility_id)
JOIN companies ON companies.company_id = tenant_id
LEFT JOIN live ON live.asset_id = a.asset_id
WHERE a.deleted_at IS NULL AND NOT skip_metrics
GROUP BY a.asset_id, a.facility_id HAVING count(*) FILTER (NOT silent) = 0
