"""Structured Streaming versions of the load jobs, reading Parquet files from landing folders.

Late data is always accepted, so there are no event-time watermarks. Every sink is idempotent,
which together with Spark's checkpointing gives exactly-once results across restarts.
"""
