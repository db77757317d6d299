"""Tests for line deduplication, checked against its SQL statement and a pure-Python reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from pumpcast.llm import lines
from pumpcast.llm.jobs import deduplicated_lines
from pumpcast.llm.methods.perfect_hash import PerfectHash
from pumpcast.llm.support.rows import wrap_with_row_key
from pumpcast.statements import load_statement
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


def reference_deduplicate_lines(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    def rank(doc_id):
        return float("inf") if doc_id is None else doc_id

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(rank(doc_id))
    duplicate_lines = {
        line: ids for line, ids in doc_ids_by_line.items() if len(ids) >= min_documents
    }
    first_doc_by_line = {
        line: min(ids) for line, ids in duplicate_lines.items() if len(line) >= 10
    }
    for doc_id, text in rows:
        all_lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in all_lines
            if first_doc_by_line.get(normalize(line), rank(doc_id)) == rank(doc_id)
        ]
        yield doc_id, text and "\n".join(kept_lines), len(all_lines), len(
            all_lines
        ) - len(kept_lines)


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    high, low = np.random.default_rng(size).integers(-(2**63), 2**63, (2, size))
    high[: size // 2] = 7
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(size))
    assert perfect_hash.bits.nbytes * 8 <= 3.5 * size + 128


def test_sample_deduplication_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, load_statement("deduplicated_lines"))
    assert_same_rows(deduplicated_lines(spark, sample_dir), expected)


@pytest.mark.parametrize("min_documents", [2, 300])
def test_handles_edge_case_rows_and_high_frequency_line(spark, min_documents):
    rng = random.Random(1)
    line_pool = [
        "Nine char",
        "Ten chars!",
        " TEN CHARS!\r",
        " ten chars!",
        "Écho écho écho",
        "",
    ]
    line_pool += ["écho écho écho", *(generate_text(seed, 4) for seed in range(900))]
    rows = [
        (n, "\n".join([*rng.choices(line_pool, k=3), "All rights reserved"]))
        for n in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (-5, "\n".join(line_pool[:3] * 2)),
        (-4, "\n".join(line_pool[:7])),
        (None, line_pool[6]),
    ]
    docs_df = create_documents_df(spark, rows)
    result_df = lines.drop_duplicate_lines(
        docs_df, min_documents=min_documents, shard_keys=100
    )
    actual = collect_sorted_tuples(result_df, "doc_id", "text", "n_lines", "n_dropped")
    assert actual == sort_rows(reference_deduplicate_lines(rows, min_documents))
    assert_extra_columns_unchanged(result_df)


def test_index_can_be_probed_with_unseen_documents(spark):
    def hash_lines(rows):
        return lines.line_hashes(wrap_with_row_key(create_documents_df(spark, rows)))

    indexed_text = "\n".join(generate_text(seed, 6) for seed in range(200))
    unseen_text = "\n".join(generate_text(seed, 6) for seed in range(200, 400))
    index = lines.build_index(hash_lines([(1, indexed_text), (2, indexed_text)]))
    duplicates_df = lines.probe_index(
        hash_lines([(3, f"{unseen_text}\n{generate_text(5, 6)}")]), index
    )
    assert collect_sorted_tuples(duplicates_df, "line") == [(200,)]
