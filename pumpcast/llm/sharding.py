"""Stable sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Growing
from `n` shards to `n + 1` moves about `1 / (n + 1)` of the rows, all into the new shard.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.llm.support.rows import number_rows

# Multiplier of the linear congruential generator used in the paper.
LCG_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each 64-bit key, which is its last jump target below `num_shards`."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        state = state * np.uint64(LCG_MULTIPLIER) + np.uint64(1)
        targets = (shard_ids[active] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = targets < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = targets[in_range]
    return shard_ids


def compute_shard_id(key: Column | str, num_shards: int) -> Column:
    """Return a key's zero-based shard ID. Keys are hashed as strings, and null is a valid key."""
    if not 1 <= num_shards < 2**31:
        raise ValueError(f"cannot deal rows over {num_shards} shards")

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    key_col = F.col(key) if isinstance(key, str) else key
    return F.arrow_udf(jump_hash_batch, "int")(F.xxhash64(key_col.cast("string")))


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, overwriting columns of those names.

    Slots are consecutive from 0, ordered by the key (nulls first) and then by the tie-breaker
    columns in `ties`. Rows with duplicate keys share a shard but get distinct slots. No other
    columns affect the assignment, and a shard need not fit in one task. Empty input returns no rows.
    """
    numbered_df = number_rows(
        df.withColumn("shard", compute_shard_id(key, num_shards)), "shard", [key, *ties]
    )
    row_with_slot = F.col("row").withField("slot", F.col("number"))
    return numbered_df.select(row_with_slot.alias("row")).select("row.*")


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their new `shard`."""
    resharded_df = df.withColumn("shard", compute_shard_id(key, new_num_shards))
    return resharded_df.filter(F.col("shard") != compute_shard_id(key, num_shards))


def write_shards(
    df: DataFrame, output_path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards are split across files."""
    sharded_df = df.withColumn("shard", compute_shard_id(key, num_shards))
    sharded_df.hint("rebalance", "shard").write.parquet(
        output_path, partitionBy="shard"
    )
