"""Data quality audits that explain which source data the report drops, misinterprets or contradicts."""
