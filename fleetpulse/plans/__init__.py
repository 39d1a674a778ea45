"""Batch jobs grouped by domain. Each takes a SparkSession and a snapshot directory and returns a DataFrame."""
