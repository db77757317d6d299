"""Deduplicate by key using range partitions with bounded row counts.

Spark sizes tasks by compressed bytes, which can leave one task sorting or hashing many millions of
rows.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from pumpcast.operators.joins import KEY_BUCKETS, key_bucket

# Approximate maximum rows per task, and the minimum when adding tasks only to use idle cores.
TASK_ROWS = 500_000
MIN_TASK_ROWS = 50_000

RANGE_PART_COLUMN = "range_part"

# Deduplicates a DataFrame on the given keys, keeping the top-ranked row for each.
ReduceFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def reduce_by_key_range(
    rows: DataFrame,
    keys: Sequence[str],
    reduce_fn: ReduceFn,
    partition_expr: Column | None = None,
) -> DataFrame:
    """Range-partition `rows` by key and apply `reduce_fn`.

    If given, `partition_expr` must be derived from the keys. Ranges are ordered by it first, so the
    result can be written partition by partition without another shuffle. Hot keys are pre-reduced
    before range partitioning. `rows` is scanned several times, so it should be materialized.
    """
    bucket = key_bucket(keys)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    skew_threshold = max(MIN_TASK_ROWS, 2 * total_rows // KEY_BUCKETS)
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if skewed_buckets:
        is_skewed = bucket.isin(skewed_buckets)
        rows = rows.filter(~is_skewed).unionByName(
            reduce_fn(rows.filter(is_skewed), keys)
        )
    if partition_expr is not None:
        rows = rows.withColumn(RANGE_PART_COLUMN, partition_expr)
        keys = [RANGE_PART_COLUMN, *keys]
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(total_rows / TASK_ROWS),
        min(num_cores, total_rows // MIN_TASK_ROWS),
        1,
    )
    return reduce_fn(rows.repartitionByRange(num_partitions, *keys), keys).drop(
        RANGE_PART_COLUMN
    )
