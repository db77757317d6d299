"""Build a version history (SCD Type 2) from repeated loads of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpcast.operators.joins import skew_join
from pumpcast.operators.ranking import latest_per_key
from pumpcast.sources.scratch import Scratch

# Keys with more rows than this are sorted in time slices rather than in a single task. Elapsed
# time then bounds both the distinct timestamps per slice and the number of slices.
HOT_KEY_ROWS = 200_000
SLICE_SECONDS = 60


def build_version_history(
    loads: DataFrame,
    keys: Sequence[str],
    loaded_at_col: str,
    value_cols: Sequence[str],
    scratch: Scratch,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return one row per key and run of consecutive loads with identical values.

    Rows with the same key and timestamp are deduplicated, keeping the greatest values. The result
    has the keys, a 1-based `version`, the value columns, `valid_from`, `valid_to` (null for the
    current version) and `load_count`. Keys and load timestamps must not be null.
    """
    loads = loads.select(*keys, F.col(loaded_at_col).alias("valid_from"), *value_cols)
    hot_keys = scratch.save(
        loads.groupBy(*keys).count().filter(F.col("count") > hot_key_rows)
    )

    # With hot keys excluded, deduplication and versioning can share a single shuffle.
    regular_loads = skew_join(loads, hot_keys, keys, "left_anti").repartition(*keys)
    history = _build_versions(
        latest_per_key(regular_loads, [*keys, "valid_from"], value_cols),
        keys,
        value_cols,
    )

    if not hot_keys.isEmpty():
        hot_loads = skew_join(loads, hot_keys, keys, "left_semi")
        sliced_loads = latest_per_key(
            hot_loads, [*keys, "valid_from"], value_cols
        ).withColumn("slice", F.floor(F.unix_seconds("valid_from") / SLICE_SECONDS))
        slice_versions = scratch.save(
            _build_versions(sliced_loads, [*keys, "slice"], value_cols)
        )
        history = history.unionByName(
            _merge_slice_histories(slice_versions, keys, value_cols)
        )
    return history


def _build_versions(
    loads: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Build the versions of each group. Requires at most one load per group and timestamp."""
    window = Window.partitionBy(*group_cols).orderBy("valid_from")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value_struct = F.struct(*value_cols)
    version_starts = loads.withColumns(
        {
            "load_no": F.row_number().over(window),
            "end_no": F.count("*").over(full_window) + 1,
            "repeats": F.equal_null(value_struct, F.lag(value_struct).over(window)),
        }
    ).filter("NOT repeats")
    next_start = F.coalesce(F.lead("load_no").over(window), "end_no")
    return version_starts.select(
        *group_cols,
        F.row_number().over(window).alias("version"),
        *value_cols,
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        (next_start - F.col("load_no")).alias("load_count"),
    )


def _merge_slice_histories(
    slice_versions: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Merge per-slice histories into a single history per key.

    Only the first and last version of a slice can extend into an adjacent slice, so only those are
    shuffled to one task. Interior versions are just renumbered by an offset.
    """
    is_first_in_slice = F.col("version") == 1
    is_boundary = is_first_in_slice | F.isnull("valid_to")
    window = Window.partitionBy(*keys).orderBy("valid_from")
    value_struct = F.struct(*value_cols)
    is_unchanged = F.equal_null(value_struct, F.lag(value_struct).over(window))
    increment = F.when(is_first_in_slice, (~is_unchanged).cast("int")).otherwise(
        F.col("version") - 1
    )
    boundaries = slice_versions.filter(is_boundary).withColumns(
        {
            "overall": F.sum(increment).over(window).cast("int"),
            "until": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )

    merged_boundaries = boundaries.groupBy(
        *keys, F.col("overall").alias("version"), *value_cols
    ).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("until", "valid_from").alias("valid_to"),
        F.sum("load_count").alias("load_count"),
    )
    offsets = boundaries.filter(is_first_in_slice).select(
        *keys, "slice", (F.col("overall") - 1).alias("shift")
    )
    interior_versions = (
        slice_versions.filter(~is_boundary)
        .join(offsets, [*keys, "slice"])
        .withColumn("version", F.col("version") + F.col("shift"))
    )
    return merged_boundaries.unionByName(interior_versions.drop("slice", "shift"))
