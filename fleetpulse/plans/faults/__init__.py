"""Fault ticket analytics: backlog, resolution times and recurring faults."""
