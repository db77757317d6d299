"""Helpers for keying, sampling, repartitioning and numbering rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpcast.sources.scratch import Scratch

# Sentinel for null ids, so that they sort last when selecting the smallest id.
MAX_ID = 2**63 - 1


def id_nulls_last(name: str) -> Column:
    """Cast an id column to long, replacing null with `MAX_ID` so that it sorts last."""
    return F.coalesce(F.col(name).cast("long"), F.lit(MAX_ID))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def wrap_with_row_key(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions, and add a `row_key`.

    The key combines the id with a content hash to distinguish different rows that share an id.
    """
    key = F.struct(
        id_nulls_last(id_column).alias("id"),
        F.xxhash64(content_column).alias("content"),
    )
    return df.select(key.alias("row_key"), F.struct("*").alias("row"))


def hash_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return a uniform, deterministic sample of at most `size` distinct rows by hashing `keys`.

    Rows are filtered before the shuffle. Otherwise every partition would send `size` rows.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2**53
    candidates = df.filter(hash_fraction * df.count() < 2 * size + 100)
    return candidates.distinct().orderBy(hash_fraction, *keys).limit(size)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is a few small files, else return it unchanged."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    is_small = (
        size_bytes < cores * split_bytes and 0 < len(df._jdf.inputFiles()) < cores
    )
    return df.repartition(cores) if is_small else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, group_column: str, order: Sequence[str]) -> DataFrame:
    """Return each `row` struct with its consecutive, zero-based `number` in its group by `order`.

    A window would process each group in a single task. This range-partitions instead, which splits
    even a group of identical rows, and offsets each row's index in its partition by the group's
    row count in earlier partitions. `group_column` must be non-null and have bounded cardinality.
    """
    spark = df.sparkSession
    sort_keys = [
        *(F.col("row")[name] for name in (group_column, *order)),
        F.col("serial"),
    ]
    serial = F.monotonically_increasing_id().alias("serial")
    with Scratch(spark) as temp_scratch:
        # Range partitioning reads its input twice and samples different bounds on each run.
        wrapped = temp_scratch.save(df.select(F.struct("*").alias("row"), serial))
        range_partitioned = wrapped.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_df = Scratch(spark).save(range_partitioned.select("row", serial))

    sorted_df = sorted_df.select(
        "*",
        F.col("row")[group_column].alias("group"),
        F.shiftright("serial", 33).alias("partition"),
    )
    # The data is sorted by group, so this has fewer rows than partition count plus group count.
    partition_stats = sorted_df.groupBy("group", "partition").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("group").orderBy("partition")
    ) - F.col("size")
    offsets = partition_stats.select(
        "group", "partition", (preceding_count - F.col("first")).alias("shift")
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), ["group", "partition"])
    return with_offsets.select(
        "row", (F.col("serial") + F.col("shift")).alias("number")
    )
