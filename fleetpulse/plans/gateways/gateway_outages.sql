SELECT facility_id, string_agg(strftime(outage_at, '%Y-%m-%d %H:%M'), ', ' ORDER BY outage_at) AS outage_times
FROM outages GROUP BY facility_id
