SELECT position_id, activated_at, last_signal_at, connected, lifetime_days, voltage FROM described
