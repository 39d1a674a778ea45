SELECT asset_id, created_local, diagnostic FROM aged_faults
