"""Tests for locally consistent parsing and fingerprint-based similarity estimation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpcast.llm.fingerprints import (
    compare_texts,
    extract_phrases,
    fingerprint_documents,
)
from pumpcast.llm.methods.consistent_parsing import parse, deterministic_coin_toss
from pumpcast.llm.support.arrays import segment_start_mask, lengths_to_offsets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    create_documents_df,
    generate_text,
)
from tests.support import collect_sorted_tuples


def get_phrases_by_fingerprint(*texts: str, min_chars: int = 1) -> dict[int, str]:
    """Return the last text's phrases keyed by fingerprint, asserting there are no collisions."""
    joined, phrases = "".join(texts), {}
    for level in parse(
        np.array(list(map(ord, joined))), lengths_to_offsets(list(map(len, texts)))
    ):
        for phrase_idx in range(*level.offsets[-2:]):
            phrase = joined[level.bounds[phrase_idx] : level.bounds[phrase_idx + 1]]
            assert phrases.setdefault(int(level.names[phrase_idx]), phrase) == phrase
    return {
        fingerprint: phrase
        for fingerprint, phrase in phrases.items()
        if len(phrase) >= min_chars
    }


def test_coin_tossing_yields_at_most_six_labels_with_distinct_neighbours():
    fingerprints = np.random.default_rng(1).permutation(100_000).astype(
        np.uint64
    ) << np.uint64(40)
    labels = deterministic_coin_toss(
        fingerprints, segment_start_mask(lengths_to_offsets([len(fingerprints)]))
    )
    assert labels.max() < 6 and (labels[1:] != labels[:-1]).all()


@pytest.mark.parametrize(
    "text", ["x", "aaaaaaa", "ab" * 500, "\0\0\1", generate_text(1, 300)]
)
def test_text_parses_to_single_root_phrase_regardless_of_batch(text):
    assert text in get_phrases_by_fingerprint(text).values()
    assert get_phrases_by_fingerprint(text) == get_phrases_by_fingerprint(
        generate_text(2, 2_000), "", text[0], text
    )


@pytest.mark.parametrize("offset", [1, 2, 3, 17, 1_000])
def test_phrases_are_shift_invariant_except_at_passage_boundaries(offset):
    passage = generate_text("passage", 3_000)
    original = get_phrases_by_fingerprint(passage)
    shifted = get_phrases_by_fingerprint(
        generate_text("before", 300)[:offset] + passage + generate_text("after")
    )
    assert len(original) > 2_000 and len(original.keys() - shifted.keys()) < 60


def test_similarity_approximates_jaccard_index_of_phrases(spark):
    base_text = generate_text(1, 3_000)
    other_text = generate_text(2, 3_000, "south")
    pairs = [
        (base_text, other_text[:split_pos] + base_text[split_pos:])
        for split_pos in (0, 1_000, 10_000, 30_000)
    ]
    pairs += [(None, ""), ("", "a"), ("a", "b"), (LONG_TEXT, LONG_TEXT[:-1])]
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], ["n", "one", "two"]
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(
            compare_texts(pairs_df, "one", "two"), "n", "two_likeness"
        )
    ]
    for pair, score in zip(pairs[:4], scores):
        left, right = (
            get_phrases_by_fingerprint(text, min_chars=10).keys() for text in pair
        )
        assert score == pytest.approx(len(left & right) / len(left | right), abs=0.12)
    assert scores[0] == 1 and scores[4:7] == [1, 0, 0] and scores[7] > 0.98


def test_edge_case_fingerprints_match_only_for_identical_texts(spark):
    rows = [*EDGE_CASE_ROWS, (1, LONG_TEXT[:-1])]
    result_df = fingerprint_documents(create_documents_df(spark, rows))
    assert_extra_columns_unchanged(result_df)
    pairs = [
        (text or "", fingerprint)
        for text, fingerprint in collect_sorted_tuples(result_df, "text", "fingerprint")
    ]
    assert len(pairs) == len(rows)
    assert (
        len(set(pairs))
        == len(dict(pairs))
        == len({fingerprint for _, fingerprint in pairs})
    )


def test_phrase_fingerprints_locate_shared_passage(spark):
    shared_text = generate_text("shared", 300)
    texts = {
        1: f"{generate_text(1, 50)} {shared_text}",
        2: f"😀 {shared_text} {generate_text(2, 80)}",
        3: None,
    }
    phrases_df = extract_phrases(create_documents_df(spark, list(texts.items())))
    span_col = F.array("doc_id", "start", "end")
    occurrences_df = phrases_df.groupBy("name").agg(
        F.collect_list(span_col).alias("at")
    )
    shared_phrases = collect_sorted_tuples(occurrences_df.filter("size(at) = 2"), "at")
    assert shared_phrases
    for (spans,) in shared_phrases:
        (passage,) = {texts[doc_id][start:end] for doc_id, start, end in spans}
        assert len(passage) >= 100 and passage.strip() in shared_text
