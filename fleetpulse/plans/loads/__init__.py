"""Ingestion jobs that load data and keep the stored tables up to date."""
