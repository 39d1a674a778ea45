"""Aggregates of the live fleet for management dashboards."""
