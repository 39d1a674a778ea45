SELECT position_id, point, uuid, qr_code, acquisition_count, asset_id, asset, asset_type, sector,
       facility_id, facility, company_id, company, representative, link
FROM described
