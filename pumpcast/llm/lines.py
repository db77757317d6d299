"""Cross-document line deduplication using a sharded minimal perfect hash index.

The index has one row per shard of distinct line hashes. Within a shard, a perfect hash function
maps each line to a slot in the fingerprint and document count arrays, using under six bytes per
non-duplicate line. Line hashes are shuffled to their shards, where each probe is an array lookup,
to find the line numbers to drop from each document. Line text is never shuffled or joined, and the
index is never collected or broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from pumpcast.llm.methods.perfect_hash import PerfectHash
from pumpcast.llm.support.arrays import to_list_array, concat_ranges, to_struct_array
from pumpcast.llm.support.columns import map_texts, text_or_empty
from pumpcast.llm.support.rows import (
    wrap_with_row_key,
    get_shuffle_partitions,
    repartition_if_small,
)
from pumpcast.operators.joins import skew_join
from pumpcast.sources.scratch import Scratch

MIN_KEY_CHARS = 10

# Soft limit on both the keys per shard and the probes per task.
KEYS_PER_SHARD = 1_000_000

# Caps the size of the broadcast table of shard loads. Past this limit, shards get larger instead.
MAX_SHARDS = 1 << 20

LINE_HASH_TYPE = pa.struct(
    [("line", pa.int32()), ("high", pa.int64()), ("low", pa.int64())]
)

# `counts` uses the smallest integer type that fits. `first_ids` has entries only for counts above 1.
SHARD_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("bits", pa.binary()),
        ("level_sizes", pa.list_(pa.int64())),
        ("fingerprints", pa.binary()),
        ("counts", pa.binary()),
        ("first_ids", pa.binary()),
    ]
)


@dataclass
class LineIndex:
    """Index rows in `SHARD_SCHEMA` and the number of shards used to partition the line hashes."""

    shards: DataFrame
    shard_count: int


def drop_duplicate_lines(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    min_documents: int = 2,
    shard_keys: int = KEYS_PER_SHARD,
    count_columns: tuple[str, str] | None = ("n_lines", "n_dropped"),
) -> DataFrame:
    """Remove cross-document duplicate lines from `text` and add total and dropped line counts.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key with
    at least `min_chars` characters that appears in at least `min_documents` documents is kept only
    in the document with the smallest `doc_id`, which retains all its occurrences. Rows with the same
    ID count as one document, and null IDs sort last. Null text stays null and, like empty text,
    counts as one line. Texts are never truncated. The `count_columns` replace existing columns with
    those names; other columns are passed through. Empty input produces no rows.
    """
    spark = docs.sparkSession
    keyed_df = wrap_with_row_key(repartition_if_small(docs))
    with Scratch(spark) as scratch:
        hashes_df = scratch.save(line_hashes(keyed_df, min_chars))
        index = build_index(hashes_df, shard_keys)
        duplicates_df = probe_index(hashes_df, index, min_documents, shard_keys)
        duplicates_by_row_df = duplicates_df.groupBy("row_key").agg(
            F.collect_set("line").alias("dropped")
        )
        dropped_lines_df = Scratch(spark).save(duplicates_by_row_df)

    split_df = skew_join(keyed_df, dropped_lines_df, ["row_key"], "left").select(
        "row", "dropped", F.split(text_or_empty("row.text"), "\n", -1).alias("lines")
    )
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_line_numbers, lambda i: F.col("lines")[i]), "\n"
    )
    row = F.col("row").withField("text", F.coalesce(deduplicated_text, "row.text"))
    counts = (F.size("lines"), F.coalesce(F.array_size("dropped"), F.lit(0)))
    for name, count in zip(count_columns or (), counts):
        row = row.withField(name, count.cast("long"))
    return split_df.select(row.alias("row")).select("row.*")


def line_hashes(keyed_df: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return `row_key`, line number and key hash for each line whose key has at least `min_chars`.

    Expects the output of `wrap_with_row_key`.
    """

    def hash_lines(texts: pa.Array) -> pa.ListArray:
        lines = pc.split_pattern(texts, "\n")
        offsets = lines.offsets.to_numpy()
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        key_bytes = (
            keys.take(eligible_indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        hash_halves = np.frombuffer(b"".join(map(xxh3_128_digest, key_bytes)), "<i8")
        line_numbers = concat_ranges(0, np.diff(offsets))[eligible_indices]
        hash_structs = to_struct_array(
            LINE_HASH_TYPE, line_numbers, hash_halves[::2], hash_halves[1::2]
        )
        return to_list_array(np.searchsorted(eligible_indices, offsets), hash_structs)

    return keyed_df.select(
        "row_key", F.inline(map_texts("row.text", hash_lines, pa.list_(LINE_HASH_TYPE)))
    )


def build_index(hashes_df: DataFrame, shard_keys: int = KEYS_PER_SHARD) -> LineIndex:
    """Index the distinct hashes from `line_hashes`, partially aggregating counts before each shuffle."""
    shard_count = min(
        max(get_shuffle_partitions(hashes_df), -(-hashes_df.count() // shard_keys)),
        MAX_SHARDS,
    )
    key_stats_df = hashes_df.groupBy("high", "low").agg(
        F.count_distinct("row_key.id").alias("documents"),
        F.min("row_key.id").alias("first_id"),
    )
    by_shard = key_stats_df.withColumn("shard", _shard_id(shard_count)).groupBy("shard")
    return LineIndex(
        by_shard.applyInArrow(_build_shard, from_arrow_schema(SHARD_SCHEMA)),
        shard_count,
    )


def probe_index(
    hashes_df: DataFrame,
    index: LineIndex,
    min_documents: int = 2,
    probes_per_task: int = KEYS_PER_SHARD,
) -> DataFrame:
    """Return `row_key` and `line` for indexed duplicate lines that first occur in another document.

    The probed lines may differ from the indexed ones: a 32-bit fingerprint rejects unknown keys.
    To handle skew, such as from a very common line, a shard that receives too many probes is
    replicated across several tasks and its probes are salted.
    """
    probes_df = hashes_df.withColumn("shard", _shard_id(index.shard_count))
    probes_per_replica = min(
        probes_per_task, 2 * hashes_df.count() // index.shard_count + 1
    )
    replica_counts_df = F.broadcast(
        probes_df.groupBy("shard").agg(
            F.ceil(F.count("*") / probes_per_replica).alias("copies")
        )
    )
    salted_probes_df = probes_df.join(replica_counts_df, "shard").selectExpr(
        *probes_df.columns, "pmod(xxhash64(row_key, line), copies) AS copy"
    )
    replicated_shards_df = index.shards.join(replica_counts_df, "shard").selectExpr(
        *SHARD_SCHEMA.names, "explode(sequence(0, copies - 1)) AS copy"
    )

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        duplicate_indices = (
            _find_duplicates(probes, shard.to_pylist()[0], min_documents)
            if len(shard)
            else []
        )
        return probes.select(["row_key", "line"]).take(
            pa.array(duplicate_indices, pa.int64())
        )

    cogrouped = salted_probes_df.groupBy("shard", "copy").cogroup(
        replicated_shards_df.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        probe_shard, hashes_df.select("row_key", "line").schema
    )


def _shard_id(shard_count: int) -> Column:
    return F.pmod("high", F.lit(shard_count)).cast("int")


def _columns(table: pa.Table, *names: str) -> Iterator[np.ndarray]:
    return (table[name].to_numpy() for name in names)


def _build_shard(keys: pa.Table) -> pa.Table:
    high, low, counts, first_ids = _columns(
        keys, "high", "low", "documents", "first_id"
    )
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    counts = counts[slot_order].astype(
        np.min_scalar_type(counts.max()).newbyteorder("<")
    )
    shard = {
        "shard": keys["shard"][0].as_py(),
        "bits": perfect_hash.bits.tobytes(),
        "level_sizes": perfect_hash.level_sizes,
        "fingerprints": low[slot_order].astype("<u4").tobytes(),
        "counts": counts.tobytes(),
        "first_ids": first_ids[slot_order][counts > 1].astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([shard], SHARD_SCHEMA)


def _find_duplicates(probes: pa.Table, shard: dict, min_documents: int) -> np.ndarray:
    high, low, doc_ids = _columns(probes.flatten(), "high", "low", "row_key.id")
    fingerprints = np.frombuffer(shard["fingerprints"], "<u4")
    counts = np.frombuffer(
        shard["counts"], f"<u{len(shard['counts']) // len(fingerprints)}"
    )
    first_ids = np.frombuffer(shard["first_ids"], "<i8")

    slots = PerfectHash(
        np.frombuffer(shard["bits"], "<u8"), shard["level_sizes"]
    ).slots(high, low)
    is_indexed = (slots >= 0) & (fingerprints[slots] == low.astype("<u4"))
    duplicate_indices = np.flatnonzero(
        is_indexed & (counts[slots] >= max(min_documents, 2))
    )
    first_id_indices = np.cumsum(counts > 1)[slots[duplicate_indices]] - 1
    return duplicate_indices[first_ids[first_id_indices] != doc_ids[duplicate_indices]]
