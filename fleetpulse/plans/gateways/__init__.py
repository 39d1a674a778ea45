"""Gateway status, outages and radio network topology."""
