"""Tests for SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from pumpcast.llm.jobs import near_duplicate_documents
from pumpcast.llm.methods.pivots import find_cluster_roots
from pumpcast.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from pumpcast.sources.scratch import Scratch
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = list(zip(words, words[1:], words[2:])) or [words] * bool(words)
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, radius=3) -> dict[int, frozenset]:
    components = []
    for value in set(fingerprints):
        adjacent = [
            c
            for c in components
            if any((value ^ other).bit_count() <= radius for other in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            frozenset({value}.union(*adjacent))
        ]
    return {value: component for component in components for value in component}


def brute_force_clusters(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(value for _, value in doc_fingerprints)

    def get_min_doc_id(value):
        return min(
            (
                i
                for i, v in doc_fingerprints
                if v in components[value] and i is not None
            ),
            default=None,
        )

    return [
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in doc_fingerprints
    ]


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate clustered fingerprints by repeatedly flipping a few bits of an earlier one."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return sorted(set(fingerprints))


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_cluster_roots_match_brute_force_within_each_bucket(radius):
    fingerprints = generate_clustered_fingerprints(600)
    bucket_ids = np.arange(len(fingerprints)) % 2
    components = find_connected_components(
        fingerprints[::2], radius
    ) | find_connected_components(fingerprints[1::2], radius)
    roots = find_cluster_roots(np.array(fingerprints, np.uint64), bucket_ids, radius)
    assert roots.tolist() == [min(components[value]) for value in fingerprints]


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = generate_clustered_fingerprints(400)
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    with Scratch(spark) as scratch:
        actual = collect_sorted_tuples(
            find_fingerprint_components(fingerprints_df, 3, 20, scratch)
        )
    roots = {
        signed(value): min(map(signed, component))
        for value, component in find_connected_components(fingerprints).items()
    }
    assert actual == sorted(pair for pair in roots.items() if pair[0] != pair[1])


def test_sample_clusters_match_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_clusters(zip(docs["doc_id"], docs["text"]))
    actual = collect_sorted_tuples(near_duplicate_documents(spark, sample_dir))
    assert actual == sorted(
        (doc_id, f"{value:016x}", min_doc_id) for doc_id, value, min_doc_id in expected
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (5, "One"),
        (6, " one\n"),
        (7, "one two"),
        (8, f"{LONG_TEXT} more"),
    ]
    docs_df = create_documents_df(spark, rows)
    expected = [
        (doc_id, signed(value), min_doc_id)
        for doc_id, value, min_doc_id in brute_force_clusters(rows)
    ]
    assert collect_sorted_tuples(find_near_duplicate_groups(docs_df)) == sort_rows(
        expected
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = collect_sorted_tuples(deduplicated_df, "doc_id", "text")
    assert [doc_id for doc_id, _ in actual] == [None, -1, 5, 7, 8, 902, 903, 904, 904]
    assert {text for doc_id, text in actual if doc_id == 904} == {
        generate_text("twice"),
        generate_text("same id"),
    }


def test_keeps_one_row_per_cluster_with_duplicate_rows_or_ids(spark):
    text = generate_text("group")
    other_text = generate_text("other")
    tied_rows = [
        (1, text),
        (1, text),
        (1, text.upper()),
        (1, text.upper()),
        (2, text),
        (2, text),
    ]
    rows = [
        *tied_rows,
        (3, other_text),
        (None, other_text),
        (None, other_text),
        (4, generate_text("alone")),
    ]
    actual = collect_sorted_tuples(
        drop_near_duplicates(create_documents_df(spark, rows)), "doc_id", "text"
    )
    assert [(doc_id, doc_text.lower()) for doc_id, doc_text in actual] == [
        (1, text),
        (3, other_text),
        (4, generate_text("alone")),
    ]
