"""Streaming jobs that incrementally update tables as reports and heartbeats arrive.

Reports can arrive days late and no row may be dropped, so these jobs do not use watermarks. State that
grows with fleet size is kept in Spark's state store. History that grows over time is kept in
date-partitioned Parquet tables, and each micro-batch reads only the partitions it affects.
"""
