"""Keyed upserts implemented as joins.

A match overwrites every target row with that key, even with nulls or older values. Keys containing
a null never match, and rows are never deleted. Either side may have heavily duplicated keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.functions.conditions import first_matching_label
from pumpcast.operators.joins import salted_join, shuffle_unless_small

INSERT = "insert"
UPDATE = "update"
AMBIGUOUS = "ambiguous"


def find_new_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in `target`."""
    unmatched = batch.join(_existing_keys(target, keys), list(keys), "left_anti")
    return unmatched.select(*batch.columns)


def upsert_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a batch into `target`. The batch must have at most one row per key."""
    return _apply_changes(target, batch, find_new_rows(target, batch, keys), keys)


def classify_batch(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each batch row with its merge `action`. The batch may contain duplicate keys.

    Rows whose key is not in the target are all inserts. A single row matching an existing key is an
    update. Multiple rows matching an existing key are ambiguous, since there is no tiebreaker.
    """
    key_counts = batch.groupBy(*keys).agg(F.count("*").alias("matches"))
    matched_keys = key_counts.join(_existing_keys(target, keys), list(keys))
    action = first_matching_label(
        {INSERT: F.isnull("matches"), AMBIGUOUS: F.col("matches") > 1}, UPDATE
    )
    joined = salted_join(batch, matched_keys, keys, "left", packed=True)
    return joined.select(*batch.columns, action.alias("action"))


def filter_by_action(action: str, classified: DataFrame) -> DataFrame:
    """Return the rows of a classified batch that have the given action."""
    return classified.filter(F.col("action") == action).drop("action")


def merge_classified_batch(
    target: DataFrame, classified: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge a classified batch into `target`, skipping ambiguous rows."""
    return _apply_changes(
        target,
        filter_by_action(UPDATE, classified),
        filter_by_action(INSERT, classified),
        keys,
    )


def _existing_keys(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    return shuffle_unless_small(target.select(*keys).distinct())


def _apply_changes(
    target: DataFrame, updates: DataFrame, inserts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    value_struct = F.struct(*[name for name in target.columns if name not in keys])
    staged_updates = updates.select(*keys, value_struct.alias("staged"))
    updated = (
        salted_join(target, staged_updates, keys, "left", packed=True)
        .select(*keys, F.coalesce("staged", value_struct).alias("current"))
        .select(*keys, "current.*")
    )
    return updated.unionByName(inserts).select(*target.columns)
