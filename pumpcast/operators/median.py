"""Compute an exact median without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_LOG_UNIT = 4096


def _bucket(value: Column) -> Column:
    """Map a value to a narrow, order-preserving histogram bucket on a log scale."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


def summarize_with_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the `count`, `min`, exact `median` and `max` of a column's non-null values per key.

    Spark's built-in `median` holds all values of a group in memory. This instead uses a histogram
    to find the buckets containing the two middle ranks, and sorts only their distinct values.
    """
    value_counts = (
        df.filter(F.isnotnull(column))
        .groupBy(*keys, F.col(column).alias("value"))
        .agg(F.count("*").alias("copies"))
        # Wrap the keys in a struct to make the join null-safe.
        .select(F.struct(*keys).alias("group"), "value", "copies")
        .withColumn("cell", F.struct("group", _bucket(F.col("value")).alias("bucket")))
    )

    group_window = Window.partitionBy("cell.group")
    median_buckets = (
        value_counts.groupBy("cell")
        .agg(
            F.sum("copies").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .select(
            "cell",
            "size",
            (F.sum("size").over(group_window.orderBy("low")) - F.col("size")).alias(
                "below"
            ),
            F.sum("size").over(group_window).alias("count"),
            F.min("low").over(group_window).alias("min"),
            F.max("high").over(group_window).alias("max"),
        )
        .filter(_contains_median(F.col("below"), F.col("size")))
    )

    cumulative_count = F.sum("copies").over(Window.partitionBy("cell").orderBy("value"))
    return (
        value_counts.join(median_buckets, "cell")
        .withColumn("below", F.col("below") + cumulative_count - F.col("copies"))
        .filter(_contains_median(F.col("below"), F.col("copies")))
        .groupBy("group", "count", "min", "max")
        .agg(F.avg("value").alias("median"))
        .select("group.*", "count", "min", "median", "max")
    )


def _contains_median(offset: Column, size: Column) -> Column:
    """Return whether the `size` sorted values after the first `offset` include a middle rank."""
    return F.col("count").between(2 * offset, 2 * (offset + size))
