"""Tests for invariants shared by all corpus jobs and for the five-stage corpus pipeline."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pumpcast.llm import jobs
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import collect_dicts, collect_sorted_tuples
from tests.test_physical_plans import get_explain_output

SHUFFLE_FREE_JOBS = [
    jobs.document_languages,
    jobs.document_quality,
    jobs.benchmark_leaks,
    jobs.personal_data,
]
SHUFFLE_JOBS = [
    jobs.deduplicated_lines,
    jobs.document_shards,
    jobs.near_duplicate_documents,
    jobs.archived_pages,
    jobs.packed_documents,
    corpus_pipeline.run,
]


@pytest.fixture
def empty_dir(small_dir, data_dir):
    for name in ("documents", "pages", "labels", "benchmark"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), f"{data_dir}/{name}.parquet")
    return data_dir


@pytest.mark.parametrize(
    "job", SHUFFLE_FREE_JOBS + SHUFFLE_JOBS, ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows_and_shuffle_free_jobs_evaluate_udf_once(
    spark, empty_dir, job
):
    result_df = job(spark, empty_dir)
    if job in SHUFFLE_FREE_JOBS:
        assert get_explain_output(result_df).count("ArrowEvalPython") == 1
        assert "hashpartitioning" not in get_explain_output(result_df)
    assert result_df.collect() == []


def test_each_pipeline_stage_applies_its_transformation(spark, data_dir, tmp_path):
    item = generate_text("item", 30)
    footer = generate_text("footer", 60)
    essay = generate_text("essay", 3_000)
    rows = [(n, f"{generate_text(n)}\n{footer}") for n in range(10)]
    rows += [(n, generate_text(n, 60, "south")) for n in range(10, 20)]
    rows += [
        (20, essay),
        (21, f"{essay} kalo"),
        (22, f"{generate_text(22)} {item}"),
        *EDGE_CASE_ROWS,
    ]
    lang_col = F.when(F.col("doc_id") < 10, "north").when(F.col("doc_id") < 20, "south")
    docs_df = create_documents_df(spark, rows).withColumns(
        {"lang": lang_col, "n_chars": F.lit(0).cast("long")}
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), f"{data_dir}/benchmark.parquet"
    )

    expected_dtypes, dropped_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        input_df = docs_df
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        dropped_ids[name] = {
            n
            for (n,) in set(collect_sorted_tuples(input_df, "doc_id"))
            - set(collect_sorted_tuples(docs_df, "doc_id"))
        }
    assert list(dropped_ids.values()) == [{-1, 900, 901, 902}, set(), {21}, {22}, set()]
    first_two_rows = collect_sorted_tuples(
        input_df.filter("doc_id < 2"), "doc_id", "text", "n_chars"
    )
    assert first_two_rows == [
        (*rows[0], len(rows[0][1])),
        (1, generate_text(1), len(generate_text(1))),
    ]


def test_written_sequences_match_packing_layout(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "sequences")
    corpus_pipeline.write_sequences(spark, small_dir, output_path)
    written_pieces = []
    for sequence in collect_dicts(spark.read.parquet(output_path)):
        assert len(sequence["ids"]) == 4 * 2048
        for piece in sequence["pieces"]:
            checksum = zlib.crc32(
                sequence["ids"][4 * piece["offset"] :][: 4 * piece["length"]]
            )
            written_pieces.append(
                (piece["doc_id"], piece["start"], sequence["sequence_id"], checksum)
            )
    layout_df = corpus_pipeline.run(spark, small_dir)
    assert written_pieces
    assert sorted(written_pieces) == collect_sorted_tuples(
        layout_df, "doc_id", "start", "sequence_id", "ids_crc32"
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_sequences(spark, small_dir, output_path)
