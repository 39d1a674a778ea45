SELECT position_id,
       CASE WHEN p.deleted_at IS NOT NULL THEN 'deleted'
            WHEN NOT coalesce(p.visible, false) THEN 'hidden'
            WHEN b.board_id IS NULL THEN 'no_board'
            WHEN b.activator_id IS NULL THEN 'no_activator'
            WHEN a.asset_id IS NULL THEN 'no_asset'
            WHEN f.facility_id IS NULL THEN 'no_facility'
            WHEN c.company_id IS NULL THEN 'no_company'
            ELSE 'metrics_skipped' END AS reason,
       c.company_id
FROM positions p
LEFT JOIN boards b USING (board_id)
LEFT JOIN assets a USING (asset_id)
LEFT JOIN facilities f USING (facility_id)
LEFT JOIN companies c ON c.company_id = f.tenant_id
WHERE position_id NOT IN (SELECT position_id FROM live)
