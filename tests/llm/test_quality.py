"""Tests for the positive-unlabelled quality classifier, evaluated on held-out rows."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pumpcast.llm.jobs import document_quality
from pumpcast.llm.methods.positive_unlabelled import fit_classifier
from pumpcast.llm.quality import fit_quality_model, score_quality, extract_text_features
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    create_documents_df,
    generate_text,
)
from tests.support import collect_dicts, collect_sorted_tuples


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(1)

    def sample_features(is_positive):
        return rng.normal(size=(len(is_positive), 4)) + np.outer(
            is_positive, [4, -3, 0, 0]
        )

    latent_labels, held_out_labels = rng.random((2, 3_000)) < prior
    model = fit_classifier(
        sample_features(np.ones(1_000)), sample_features(latent_labels)
    )
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert (
        (model.scores(sample_features(held_out_labels)) >= 0.5) == held_out_labels
    ).mean() > 0.97


def test_classifies_held_out_documents(spark, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    label_by_doc_id = dict(zip(labels["doc_id"], labels["quality"]))
    rows = collect_dicts(document_quality(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    for label in (0, 1):
        eval_rows = [
            row
            for row in rows
            if row["held_out"] and label_by_doc_id.get(row["doc_id"]) == label
        ]
        assert (
            sum(row["predicted"] == label for row in eval_rows)
            >= 0.95 * len(eval_rows)
            > 0
        )


def test_features_do_not_depend_on_batching():
    texts = pa.array(["a a a a", "a a", "", generate_text(1, 600), "!!"])
    per_row_features = [
        extract_text_features(texts[i : i + 1]) for i in range(len(texts))
    ]
    assert np.array_equal(extract_text_features(texts), np.vstack(per_row_features))


def test_scores_edge_case_rows(spark):
    # The low-quality documents are synthetic.
    rows = [
        (n, generate_text(n) if n % 4 else generate_text(n).upper().replace(" ", "$$ "))
        for n in range(200)
    ]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    positive_rows = [(n, None) for n in (*range(1, 200, 2), 1, None, 904, 5_000)]
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, create_documents_df(spark, positive_rows))
    )
    assert_extra_columns_unchanged(scored_df, replaced=("score",))
    actual = collect_sorted_tuples(scored_df, "doc_id", "text", "score", "predicted")
    assert len(actual) == len(rows + EDGE_CASE_ROWS)
    for doc_id, text, score, predicted in actual:
        assert 0 <= score <= any(map(str.isalpha, text or ""))
        assert doc_id not in range(200) or predicted == bool(doc_id % 4)
