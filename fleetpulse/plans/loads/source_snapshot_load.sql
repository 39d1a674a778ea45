WITH ids (table_name, ids) AS (
    SELECT 'positions', list(position_id) FROM positions
    UNION ALL SELECT 'boards', list(board_id) FROM boards
    UNION ALL SELECT 'assets', list(asset_id) FROM assets
    UNION ALL SELECT 'facilities', list(facility_id) FROM facilities
    UNION ALL SELECT 'companies', list(company_id) FROM companies
    UNION ALL SELECT 'app_users', list(user_id) FROM app_users
    UNION ALL SELECT 'lookups', list(lookup_id) FROM lookups
    UNION ALL SELECT 'endpoint_summaries', list(summary_id) FROM endpoint_summaries
    UNION ALL SELECT 'occurrences', list(occurrence_id) FROM occurrences
    UNION ALL SELECT 'occurrence_diagnostics', list(occurrence_id) FROM occurrence_diagnostics
)
SELECT table_name, coalesce(len(ids), 0) AS row_count, coalesce(len(ids) - list_count(ids), 0) AS null_ids,
       coalesce(list_unique(ids), 0)::BIGINT AS distinct_ids, list_min(ids) AS min_id, list_max(ids) AS max_id
FROM ids
