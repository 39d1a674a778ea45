SELECT right(activator_id, 6) AS qr_code, count(*) AS boards, count(DISTINCT activator_id) AS serials,
       min(board_id) AS first_board_id, count(DISTINCT facility_id) < count(facility_id) AS same_facility
FROM boards LEFT JOIN assets USING (asset_id)
WHERE activator_id IS NOT NULL
GROUP BY qr_code HAVING count(*) >= 2
