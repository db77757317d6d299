"""Implementations of published algorithms that run on a bounded batch, shard or sample from Spark."""
