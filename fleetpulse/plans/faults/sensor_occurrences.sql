SELECT position_id, asset_id, created_local, diagnostic FROM live LEFT JOIN aged_faults USING (asset_id)
