"""Tests for PII detection. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from pumpcast.llm.jobs import personal_data
from pumpcast.llm.pii import find_personal_data, fit_tagger, labelled_examples, redact
from pumpcast.llm.pii.patterns import find_pattern_spans
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    create_documents_df,
    generate_text,
)
from tests.support import collect_dicts, collect_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind, value):
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [*EDGE_CASE_ROWS, *((seed, generate_text(seed)) for seed in range(100))]
    return fit_tagger(labelled_examples(create_documents_df(spark, rows)))


def test_optimized_patterns_match_reference_patterns():
    rng = random.Random(1)
    fragments = [
        *"@@...+-_ ()é\na",
        "b.c",
        "0",
        "25",
        "0255",
        "256",
        "1.2.3",
        "4111 1111",
        "+55 21",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=14))
        assert find_pattern_spans(text) == reference_pii_spans(text), text


def test_patterns_run_in_linear_time_on_long_repetitive_input():
    assert (
        find_pattern_spans("a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1 " + "1 " * 10**6)
        == []
    )


def test_sample_includes_reference_spans_and_clean_documents_have_none(
    spark, sample_dir
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    rows = collect_dicts(personal_data(spark, sample_dir))
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_pii_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert (
            re.search(r"\d{4}|@|\d\.\d+\.\d", texts[row["doc_id"]]) or not row["spans"]
        )


def test_tagger_detects_formats_missed_by_patterns(spark, tagger):
    expected_redactions = {
        "(202) 555-0143": "[PHONE]",
        "202-555-0143": "[PHONE]",
        "ana.lima [at] example.org": "[EMAIL]",
        "ana(at)example.com": "[EMAIL]",
        "192[.]0[.]2[.]17": "[IP]",
        "3782 822463 10005": "[CARD]",
        "192.0.2.1 4111111111111111": "[IP] [CARD]",
    }
    non_pii_values = [
        "2024-03-04",
        "4111111111111112",
        "version 2.0.",
        "1,234,567.89",
        "@ana",
        "1999",
    ]
    cases = [*expected_redactions.items(), *zip(non_pii_values, non_pii_values)]
    template = generate_text("before", 445) + " {} " + generate_text("after", 9)
    docs_df = create_documents_df(
        spark, [(n, template.format(value)) for n, (value, _) in enumerate(cases)]
    )
    actual = collect_sorted_tuples(
        find_personal_data(docs_df, tagger).select("doc_id", redact())
    )
    assert actual == [(n, template.format(value)) for n, (_, value) in enumerate(cases)]


def test_handles_edge_case_rows(spark, tagger):
    rows = [*EDGE_CASE_ROWS, (1, f"😀{LONG_TEXT} ana@example.org")]
    result_df = find_personal_data(create_documents_df(spark, rows), tagger)
    assert_extra_columns_unchanged(result_df)
    span_starts = collect_sorted_tuples(result_df, "doc_id", "spans.start")
    assert len(span_starts) == len(rows)
    assert [row for row in span_starts if row[1]] == [(1, [len(LONG_TEXT) + 2])]


def test_untrained_tagger_returns_only_pattern_spans(spark):
    untrained_tagger = fit_tagger(
        labelled_examples(create_documents_df(spark, []), count=0)
    )
    result_df = find_personal_data(
        create_documents_df(spark, [(1, "ana@example.org 202-555-0143")]),
        untrained_tagger,
    )
    assert collect_sorted_tuples(result_df, "spans.kind") == [(["email"],)]
