SELECT position_id, gateway_id, outage_at, date_diff('minute', last_signal_at, outage_at) AS gap_minutes
FROM live LEFT JOIN outages USING (facility_id)
WHERE silent AND last_signal_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY abs(gap_minutes), outage_at, gateway_id) = 1
