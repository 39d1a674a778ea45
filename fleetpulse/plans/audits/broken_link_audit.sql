WITH links (link, target, ids) AS (
    SELECT 'positions.board_id', 'boards', list(board_id) FROM positions
    UNION ALL SELECT 'positions.sys_sensor_type_id', 'sys_sensor_type',
                     list(sys_sensor_type_id) FROM positions
    UNION ALL SELECT 'boards.asset_id', 'assets', list(asset_id) FROM boards
    UNION ALL SELECT 'boards.updated_by', 'app_users', list(updated_by) FROM boards
    UNION ALL SELECT 'boards.sys_board_type_id', 'sys_board_type', list(sys_board_type_id) FROM boards
    UNION ALL SELECT 'assets.facility_id', 'facilities', list(facility_id) FROM assets
    UNION ALL SELECT 'assets.sys_asset_type_id', 'sys_asset_type', list(sys_asset_type_id) FROM assets
    UNION ALL SELECT 'assets.asset_type_id', 'asset_type', list(asset_type_id) FROM assets
    UNION ALL SELECT 'assets.facility_sector_id', 'facility_sector', list(facility_sector_id) FROM assets
    UNION ALL SELECT 'facilities.tenant_id', 'companies', list(tenant_id) FROM facilities
    UNION ALL SELECT 'companies.representative_id', 'representative', list(representative_id) FROM companies
    UNION ALL SELECT 'app_users.representative_id', 'representative', list(representative_id) FROM app_users
    UNION ALL SELECT 'occurrences.asset_id', 'assets', list(asset_id) FROM occurrences
    UNION ALL SELECT 'occurrence_diagnostics.occurrence_id', 'occurrences', list(occurrence_id)
              FROM occurrence_diagnostics
    UNION ALL SELECT 'gateways.facility_id', 'facilities', list(facility_id) FROM registry
),
targets (target, id) AS (
    SELECT kind, lookup_id FROM lookups
    UNION ALL SELECT 'boards', board_id FROM boards
    UNION ALL SELECT 'assets', asset_id FROM assets
    UNION ALL SELECT 'app_users', user_id FROM app_users
    UNION ALL SELECT 'facilities', facility_id FROM facilities
    UNION ALL SELECT 'companies', company_id FROM companies
    UNION ALL SELECT 'occurrences', occurrence_id FROM occurrences
),
broken AS (
    SELECT link, count(id) AS broken_links, count(DISTINCT id) AS missing_ids
    FROM (SELECT link, target, unnest(ids) AS id FROM links) ANTI JOIN targets USING (target, id)
    GROUP BY link
)
SELECT link, coalesce(len(ids), 0) AS row_count, coalesce(len(ids) - list_count(ids), 0) AS null_links,
       coalesce(broken_links, 0) AS broken_links, coalesce(missing_ids, 0) AS missing_ids
FROM links LEFT JOIN broken USING (link)
