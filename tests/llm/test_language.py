"""Tests for language identification on synthetic languages and held-out sample documents."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pumpcast.llm.jobs import document_languages
from pumpcast.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_extra_columns_unchanged,
    create_documents_df,
    generate_text,
)
from tests.support import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 40, language), language)
        for language in SYLLABLES
        for seed in range(15)
    ]
    rows += [(None, "north"), ("", "south"), (generate_text(0, 40, "east"), None)]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    lang_by_doc_id = dict(zip(docs["doc_id"], docs["lang"]))
    rows = collect_dicts(document_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(lang_by_doc_id)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    is_correct = [
        row["lang_pred"] == lang_by_doc_id[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_detects_language_switch_at_word_boundary(model):
    first = generate_text("a", 30, "north")
    second = generate_text("b", 10, "south")
    (prediction,) = model.predict(pa.array([f"{first}. {second.upper()}!"])).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == (
        "north",
        pytest.approx(0.75, abs=0.03),
    )
    assert prediction["lang_spans"] == [
        {"lang": "north", "start": 0, "end": len(first)},
        {"lang": "south", "start": len(first) + 2, "end": len(first) + 2 + len(second)},
    ]


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    texts = pa.array(
        [
            generate_text(1, 3_000) + " " + generate_text(2, 7_000, "east"),
            "",
            "ra ko",
            generate_text(3),
        ]
    )
    batch_predictions = model.predict(texts).to_pylist()
    assert batch_predictions[0]["lang_pred"] == "east"
    assert batch_predictions == [
        model.predict(texts[n : n + 1])[0].as_py() for n in range(len(texts))
    ]


def test_handles_edge_case_rows(spark, model):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    result_df = identify_languages(docs_df, model)
    assert_extra_columns_unchanged(result_df, replaced=("score",))
    rows = collect_sorted_tuples(result_df, "text", "lang_pred", "score")
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, language, score in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (language != "und") == (0 < score <= 1) == has_letter

    filtered_df = filter_by_language_score(docs_df, model, min_score=0.99)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (None,),
        (904,),
        (904,),
        (904,),
        (2**62,),
    ]


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert untrained_model.predict(pa.array([generate_text(1)])).field(
        "lang_pred"
    ).to_pylist() == ["und"]
