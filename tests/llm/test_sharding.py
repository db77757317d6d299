"""Tests for jump consistent hashing against a scalar reference, and for slot assignment within shards."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import xxhash

from pumpcast.llm.jobs import document_shards
from pumpcast.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    create_documents_df,
)
from tests.support import collect_sorted_tuples


def jump_consistent_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def expected_shard(doc_id: int, num_shards: int) -> int:
    return jump_consistent_hash(
        xxhash.xxh64_intdigest(str(doc_id).encode(), 42), num_shards
    )


def test_jump_hash_matches_reference_and_moves_keys_only_to_new_shard():
    keys = np.random.default_rng(1).integers(2**64, size=40_000, dtype=np.uint64)
    for num_shards in (1, 2, 40, 2**31 - 1):
        assert jump_hash(keys[:500], num_shards).tolist() == [
            jump_consistent_hash(int(k), num_shards) for k in keys[:500]
        ]
    before = jump_hash(keys, 40)
    after = jump_hash(keys, 41)
    assert set(after[before != after]) == {40}
    assert np.abs(np.bincount(after) / len(keys) * 41 - 1).max() < 0.15


def test_shards_sample_documents_by_doc_id(spark, small_dir):
    expected, shard_sizes = [], defaultdict(int)
    for doc in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        doc_id, data = doc["doc_id"], doc["text"].encode()
        shard = expected_shard(doc_id, 40)
        shard_after_resize = expected_shard(doc_id, 41)
        size_and_checksum = len(data) + 16, zlib.crc32(data)
        expected.append(
            (
                doc_id,
                *size_and_checksum,
                "key",
                shard,
                shard_sizes[shard],
                shard_after_resize,
            )
        )
        shard_sizes[shard] += 1
    assert collect_sorted_tuples(document_shards(spark, small_dir)) == expected


def test_slots_are_contiguous_with_edge_case_rows_and_hot_key(spark):
    rows = [*EDGE_CASE_ROWS, *[(7, "copy")] * 500]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        sharded_df = assign_shards(create_documents_df(spark, rows), 3)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_extra_columns_unchanged(sharded_df, replaced=("shard",))
    slots_by_shard = defaultdict(list)
    for shard, slot, doc_id in collect_sorted_tuples(
        sharded_df, "shard", "slot", "doc_id"
    ):
        slots_by_shard[shard].append(slot)
        assert doc_id is None or shard == expected_shard(doc_id, 3)
    assert sum(map(len, slots_by_shard.values())) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_writes_shards_and_finds_rows_reassigned_by_resharding(spark, target):
    docs_df = spark.range(200).toDF("doc_id")
    write_shards(docs_df, target, 3)
    assert collect_sorted_tuples(spark.read.parquet(target)) == [
        (n, expected_shard(n, 3)) for n in range(200)
    ]
    assert collect_sorted_tuples(find_reassigned_rows(docs_df, 3, 4)) == [
        (n, 3) for n in range(200) if expected_shard(n, 4) == 3
    ]
