"""Tests for benchmark leak detection on synthetic items, checked against a full edit-distance DP."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pumpcast.llm.decontamination import (
    BenchmarkIndex,
    LeakDetectionConfig,
    iter_benchmark_blocks,
    drop_contaminated,
    find_leaks,
)
from pumpcast.llm.jobs import benchmark_leaks
from pumpcast.llm.methods.cgk import find_best_match
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    create_documents_df,
    generate_text,
)
from tests.support import collect_sorted_tuples


def substring_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def search(items: list[str], texts: list[str]) -> list[list[dict]]:
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), LeakDetectionConfig()
    )
    return index.search(pa.array(texts)).to_pylist()


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(500):
        pattern, text = (
            rng.choices(range(3), k=rng.randint(1, size)) for size in (70, 90)
        )
        distance, end = find_best_match(pattern, text)
        assert (
            distance
            == substring_edit_distance(pattern, text)
            == substring_edit_distance(pattern, text[:end])
        )


def test_edited_copies_meet_target_recall_without_false_positives():
    rng = random.Random(2)
    items = [
        generate_text(seed, rng.choice([10, 14, 23, 37, 60, 64, 65, 150]))
        for seed in range(60)
    ]
    texts, source_ids = [], []
    for doc_idx in range(600):
        source_ids.append(rng.randrange(len(items)))
        words = items[source_ids[-1]].split()
        for _ in range(round(len(words) * rng.uniform(0.1, 0.27))):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], ["added", words[pos]]])
        padding = [
            generate_text(f"{side}{doc_idx}", rng.choice([0, 30])) for side in "ab"
        ]
        texts.append(" ".join([padding[0], *words, padding[1]]))

    detected = []
    for text, source_id, leaks in zip(texts, source_ids, search(items, texts)):
        item_words = items[source_id].split()
        distance = substring_edit_distance(item_words, text.split())
        if distance <= len(item_words) // 5:
            detected.append(bool(leaks))
        for leak in leaks:
            assert (leak["item_id"], leak["edits"]) == (
                source_id,
                min(distance, len(item_words) // 5),
            )
            assert (
                substring_edit_distance(
                    item_words, text[leak["start"] : leak["end"]].split()
                )
                == distance
            )
    assert len(detected) > 300 and sum(detected) >= LeakDetectionConfig().recall * len(
        detected
    )


def test_search_ignores_case_and_punctuation_and_matches_long_lines_individually():
    question = generate_text("question", 12)
    answer = generate_text("answer", 9)
    items = [f"{question}?\n{answer}.", "ka lo min", "zé bra vi do"]
    reformatted = "> " + items[0].upper().replace(" ", "!! ")
    results = search(
        items,
        [reformatted, question, answer, "ka lo min", "Zé, bra, vi, do", "zé bra vi"],
    )
    assert results[0] == [
        dict(item_id=0, is_whole=True, edits=0, start=2, end=len(reformatted) - 1)
    ]
    is_whole_flags = [[leak["is_whole"] for leak in leaks] for leaks in results[1:]]
    assert is_whole_flags == [[False], [], [], [True], []]


def test_matches_do_not_cross_document_boundaries():
    words = generate_text(1, 40).split()
    assert search([" ".join(words)], [" ".join(words[:20]), " ".join(words[20:])]) == [
        [],
        [],
    ]


def test_templated_items_are_verified_in_bounded_batches_without_missing_matches(
    monkeypatch,
):
    template = generate_text("template", 15)
    items = [f"{template} {' '.join(f'w{n}x{k}' for k in range(5))}" for n in range(60)]
    texts = [
        f"{generate_text(n, 5)} {template} {generate_text(-n, 8)}" for n in range(1, 30)
    ] + items[::20]
    batch_sizes = []
    original_regions = BenchmarkIndex._regions

    def spy_regions(index, starts, *args):
        batch_sizes.append(len(starts))
        return original_regions(index, starts, *args)

    monkeypatch.setattr(BenchmarkIndex, "_regions", spy_regions)
    monkeypatch.setattr("pumpcast.llm.decontamination.PAIRS_AT_ONCE", 100)
    matched_ids = [
        sorted(leak["item_id"] for leak in leaks) for leaks in search(items, texts)
    ]
    assert matched_ids == [[]] * 29 + [[0], [20], [40]]
    assert max(batch_sizes) < 300 and sum(batch_sizes) > 1_000


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def read_normalized_texts(table, id_column):
        rows = pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        return {
            row[id_column]: " ".join(re.findall(r"\w+", row["text"].lower()))
            for row in rows
        }

    items = read_normalized_texts("benchmark", "item_id")
    texts = read_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id, item_id, 0)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    actual = collect_sorted_tuples(
        benchmark_leaks(spark, sample_dir), "doc_id", "item_id", "edits"
    )
    assert actual and actual == sorted(expected)


@pytest.mark.parametrize("block_chars", [10**6, 400])
def test_handles_edge_case_documents_and_items(spark, block_chars):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, generate_text("twice")),
        (1, generate_text("twice")),
        (2, None),
        (3, ""),
        (None, suffix),
    ]
    benchmark_df = create_documents_df(spark, items).withColumnRenamed(
        "doc_id", "item_id"
    )
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    config = LeakDetectionConfig(block_chars=block_chars)
    actual = collect_sorted_tuples(
        find_leaks(docs_df, benchmark_df, config), "doc_id", "leaks.item_id"
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert [row for row in actual if row[1]] == [
        (904, [1]),
        (904, [1]),
        (2**62, [None]),
    ]

    clean_df = drop_contaminated(docs_df, benchmark_df, config)
    assert (clean_df.columns, clean_df.count()) == (
        docs_df.columns,
        len(EDGE_CASE_ROWS) - 3,
    )
    assert_extra_columns_unchanged(clean_df)


def test_items_with_duplicate_ids_are_split_across_blocks_and_all_detected(spark):
    items = [generate_text(seed, 20) for seed in range(6)]
    benchmark_df = create_documents_df(spark, [(7, item) for item in items * 2])
    benchmark_df = benchmark_df.withColumnRenamed("doc_id", "item_id")
    blocks = [
        block["text"].to_pylist() for block in iter_benchmark_blocks(benchmark_df, 400)
    ]
    assert sum(blocks, []) == sorted(items)
    assert max(len("".join(block)) for block in blocks) <= 400

    docs_df = create_documents_df(
        spark, [(1, " ".join(items)), (2, items[3]), (3, generate_text("clean"))]
    )
    single_block_leaks, multi_block_leaks = (
        collect_sorted_tuples(
            find_leaks(docs_df, benchmark_df, config),
            "doc_id",
            "leaks.start",
            "leaks.end",
        )
        for config in (LeakDetectionConfig(), LeakDetectionConfig(block_chars=400))
    )
    assert single_block_leaks == multi_block_leaks
    assert [len(starts) for _, starts, _ in multi_block_leaks] == [6, 1, 0]
