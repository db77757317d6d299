"""Collect metrics during a write, without an extra pass over the data."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Writes a DataFrame without filtering or shuffling it, and returns the written data.
WriteFn = Callable[[DataFrame], DataFrame]


def write_with_metrics(
    write_fn: WriteFn, rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `rows` and return the written data with the values of the given aggregate metrics."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return write_fn(rows.observe(observation, *metric_exprs)), observation.get


def write_with_count(write_fn: WriteFn, rows: DataFrame) -> tuple[DataFrame, int]:
    """Write `rows` and return the written data with its row count."""
    written, metrics = write_with_metrics(write_fn, rows, count=F.count("*"))
    return written, metrics["count"]
