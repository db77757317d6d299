"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The number of hash buckets used to detect key skew, and the minimum number of rows per salt value
# when a skewed bucket is split.
KEY_BUCKETS = 4096
MIN_ROWS_PER_SALT = 100_000

# Approximate ratio of in-memory size to Parquet size for rows with repeated URLs, towns or keys.
DECOMPRESSION_RATIO = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def shuffle_unless_small(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless `lookup` is small enough to broadcast once decompressed.

    Spark estimates the size of a join input from its files, so it could otherwise broadcast
    millions of rows that compress well or were exploded from arrays.
    """
    return (
        lookup if _fits_broadcast(lookup, DECOMPRESSION_RATIO) else lookup.hint("merge")
    )


def key_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket of a row's key, used to detect skew."""
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays parallel when a single key dominates `df`.

    Adaptive query execution (AQE) broadcasts a lookup that is small at runtime, and otherwise
    splits a hot key across tasks. However, it will not split a join that shares its shuffle with an
    upstream or downstream aggregation. Adding a key hash to the join keys forces its own shuffle.
    """
    key_hash = F.xxhash64(*keys).alias("key_hash")
    joined = df.select("*", key_hash).join(
        lookup.select("*", key_hash), ["key_hash", *keys], how
    )
    return joined.drop("key_hash")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    min_piece_rows: int = MIN_ROWS_PER_SALT,
    packed: bool = False,
) -> DataFrame:
    """Perform a `skew_join` after counting the keys of `df` and salting the skewed ones.

    AQE detects skew by compressed size, so it misses millions of near-duplicate rows. This uses row
    counts instead, at the cost of an extra scan of the keys. Salting at most roughly doubles the
    lookup. Counting is skipped if Spark will broadcast the lookup, since `df` is then not shuffled.

    Set `packed` if either side is much larger in memory than on disk. The lookup is then handled as
    in `shuffle_unless_small`.
    """
    if _fits_broadcast(lookup, DECOMPRESSION_RATIO if packed else 1):
        return df.join(lookup, list(keys), how)
    if packed:
        lookup = lookup.hint("merge")
    bucket = key_bucket(keys)
    bucket_sizes = dict(
        df.groupBy(bucket).count().filter(F.col("count") > min_piece_rows).collect()
    )
    rows_per_salt = max(min_piece_rows, sum(bucket_sizes.values()) // KEY_BUCKETS)
    salt_counts = {
        bucket_id: size // rows_per_salt for bucket_id, size in bucket_sizes.items()
    }
    salt_map_args = ", ".join(
        f"{bucket_id}L, {count}L"
        for bucket_id, count in salt_counts.items()
        if count > 1
    )
    if not salt_map_args:
        return skew_join(df, lookup, keys, how)

    num_salts = F.coalesce(
        F.try_element_at(F.expr(f"map({salt_map_args})"), bucket), F.lit(1)
    )
    # Unlike a random salt, this one is deterministic across task retries.
    salt = F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), num_salts)
    salted_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return skew_join(
        df.withColumn("salt", salt), salted_lookup, [*keys, "salt"], how
    ).drop("salt")


def _fits_broadcast(df: DataFrame, decompression_ratio: int) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes * decompression_ratio <= threshold


def as_of_join(
    df: DataFrame, updates: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add the latest non-null value of each `updates` column as of each row's date, inclusive.

    Both sides must have at most one row per key and date. The date range then bounds the rows per
    key, so a single sort suffices and no row is joined against a key's full history.
    """
    value_cols = [name for name in updates.columns if name not in (*keys, date_col)]
    timeline = union_all(
        [
            df.withColumn("is_row", F.lit(True)),
            updates.withColumn("is_row", F.lit(False)),
        ]
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, "is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_values = {
        name: F.last(name, ignorenulls=True).over(running_window) for name in value_cols
    }
    return timeline.withColumns(latest_values).filter("is_row").drop("is_row")
