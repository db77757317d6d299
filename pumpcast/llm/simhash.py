"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Fingerprints are first deduplicated, then hashed into cells (buckets) small enough for one task,
so that every near-duplicate pair shares a cell. Within a cell, the pivot table prunes candidate
pairs and the rest are verified. Each cell emits at most one edge per fingerprint, and the edges
are merged into connected components across the cluster. No match is missed at any scale.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pumpcast.llm.methods.pivots import find_cluster_roots
from pumpcast.llm.support.arrays import lengths_to_segment_ids, run_offsets
from pumpcast.llm.support.columns import map_texts
from pumpcast.llm.support.rows import MAX_ID, wrap_with_row_key, repartition_if_small
from pumpcast.operators.components import connected_components
from pumpcast.operators.joins import skew_join, salted_join, union_all
from pumpcast.sources.scratch import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Cells with more fingerprints than this are split again, never dropped or truncated.
CELL_SIZE = 1_024

SHINGLE_BATCH_SIZE = 50_000


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates,
    so a tie gives 0. Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer
    than `shingle_words` words is a single shingle. Null text or text with no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        bits = np.stack([_majority_bits(text, shingle_words) for text in encoded])
        return pa.array(np.packbits(bits).view("<i8"))

    return map_texts(text, compute_fingerprints, pa.int64())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicate rows.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest `doc_id` in the row's connected component, and is null only if all its ids are
    null. Null and empty texts have fingerprint 0 and are matched like any other. Long texts are
    not truncated. Other columns are not read, and empty input returns no rows.
    """
    with_roots = _assign_component_roots(docs, shingle_words, max_distance, cell_size)
    min_ids = with_roots.groupBy("root").agg(F.min("row_key.id").alias("first_id"))
    return salted_join(with_roots, min_ids, ["root"]).select(
        F.nullif("row_key.id", F.lit(MAX_ID)).alias("doc_id"),
        "fingerprint",
        F.nullif("first_id", F.lit(MAX_ID)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `find_near_duplicate_groups`.

    Ties on `doc_id` are broken by a hash of the text, and exact duplicates are reduced to one row.
    All columns are preserved, regardless of their names. Empty input returns no rows.

    Full rows are joined only against the keys to drop, and only exact duplicates are aggregated.
    """
    with_roots = _assign_component_roots(docs, shingle_words, max_distance, CELL_SIZE)
    groups = with_roots.groupBy("root").agg(
        F.min("row_key").alias("first"), F.count("*").alias("size")
    )
    candidates = salted_join(with_roots, groups.filter("size > 1"), ["root"])
    key_counts = candidates.groupBy(
        "row_key", (F.col("row_key") == F.col("first")).alias("is_first")
    ).count()
    drop_keys = Scratch(docs.sparkSession).save(
        key_counts.filter("count > 1 OR NOT is_first")
    )

    keyed_df = wrap_with_row_key(docs)
    duplicate_keys = drop_keys.filter("is_first")
    deduplicated = skew_join(keyed_df, drop_keys, ["row_key"], "left_anti")
    if not duplicate_keys.isEmpty():
        exact_duplicates = skew_join(keyed_df, duplicate_keys, ["row_key"], "left_semi")
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["row_key"])
        )
    return deduplicated.select("row.*")


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int, cell_size: int, scratch: Scratch
) -> DataFrame:
    """Map each `fingerprint` to `root`, its component's minimum. Roots themselves are omitted."""
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")
    # Any larger cell varies in more than max_distance bits, so every split makes it smaller.
    cell_size = max(cell_size, min(2**max_distance, MAX_ID))

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, members in _rebatch_by_cell(batches):
            roots = find_cluster_roots(
                members.view(np.uint64), cell_ids, max_distance
            ).view(np.int64)
            endpoints = np.stack([members, roots])[:, members != roots]
            yield pa.record_batch(
                {"node": endpoints.max(axis=0), "parent": endpoints.min(axis=0)}
            )

    cells = _cells(
        fingerprints.select("fingerprint").distinct(), max_distance, cell_size, scratch
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    components = connected_components(
        sorted_cells.mapInArrow(build_edges, "node long, parent long"), scratch
    )
    return components.selectExpr("node AS fingerprint", "parent AS root")


def _assign_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each row's `row_key`, `fingerprint` and component `root`."""
    result_scratch = Scratch(docs.sparkSession)
    fingerprint = simhash("row.text", shingle_words).alias("fingerprint")
    with Scratch(docs.sparkSession) as temp_scratch:
        fingerprints = temp_scratch.save(
            wrap_with_row_key(repartition_if_small(docs)).select("row_key", fingerprint)
        )
        roots = find_fingerprint_components(
            fingerprints, max_distance, cell_size, temp_scratch
        )
        with_roots = salted_join(fingerprints, roots, ["fingerprint"], "left")
        return result_scratch.save(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return votes > 0


def _cells(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    cell_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Bucket fingerprints into cells of at most `cell_size`, as `cell` and `fingerprint` rows.

    The bits that vary within a cell are split into `max_distance + 1` masks. By the pigeonhole
    principle, near-duplicates match under at least one mask, so they share a smaller cell.
    """
    initial_masks = F.lit(_split_bit_masks(-1, max_distance + 1)).cast("array<long>")
    pending = scratch.save(distinct_fingerprints).withColumns(
        {"cell": F.lit(0), "masks": initial_masks}
    )

    def build_masks(varying_bits: pa.Array) -> pa.Array:
        masks = [
            _split_bit_masks(bits, max_distance + 1)
            for bits in varying_bits.to_pylist()
        ]
        return pa.array(masks, pa.list_(pa.int64()))

    completed = []
    while True:
        bucketed = pending.selectExpr(
            "cell", "fingerprint", "explode(masks) AS mask"
        ).selectExpr("xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint")
        varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias(
            "varying"
        )
        cell_stats = bucketed.groupBy("cell").agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized = scratch.save(cell_stats.filter(F.col("size") > cell_size))
        if oversized.isEmpty():
            return union_all([*completed, bucketed])
        oversized = oversized.select(
            "cell", F.arrow_udf(build_masks, "array<long>")("varying").alias("masks")
        )
        with_masks = scratch.save(salted_join(bucketed, oversized, ["cell"], "left"))
        completed.append(with_masks.filter("masks IS NULL").drop("masks"))
        pending = with_masks.filter("masks IS NOT NULL")


def _split_bit_masks(bits: int, num_masks: int) -> list[int]:
    """Distribute the set bits of a signed long round-robin over `num_masks` signed longs."""
    values = [
        1 << position if position < 63 else -(1 << 63)
        for position in range(64)
        if bits >> position & 1
    ]
    return [sum(values[start::num_masks]) for start in range(num_masks)]


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch cell-sorted input so no cell spans batches. Yield cell indices and fingerprints."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        offsets = run_offsets(buffer[0])[:-1]
        yield lengths_to_segment_ids(np.diff(offsets)), buffer[1, : offsets[-1]]
        buffer = buffer[:, offsets[-1] :]
    yield np.zeros(buffer.shape[1], np.int64), buffer[1]
