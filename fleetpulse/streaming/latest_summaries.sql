SELECT sensor, summary_id, reported_at, gateway_id, firmware, hardware, temperature FROM summaries
