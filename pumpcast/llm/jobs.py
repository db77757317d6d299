"""Jobs that run the operators on a directory of corpus tables and return compact reports.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each stored as `<name>.parquet`. Reports contain
checksums instead of full texts so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.llm.decontamination import find_leaks
from pumpcast.llm.language import fit_language_model, identify_languages
from pumpcast.llm.lines import drop_duplicate_lines
from pumpcast.llm.packing import SEQUENCE_TOKENS, pack_pieces
from pumpcast.llm.pii import KINDS, find_personal_data, fit_tagger, labelled_examples
from pumpcast.llm.quality import fit_quality_model, score_quality
from pumpcast.llm.sharding import assign_shards, compute_shard_id
from pumpcast.llm.simhash import find_near_duplicate_groups
from pumpcast.llm.support.columns import text_or_empty
from pumpcast.llm.tokens import tokenize_into_pieces
from pumpcast.llm.warc import read_archives, write_archives
from pumpcast.settings import DEFAULT_RUN_DAY, scheduled_time
from pumpcast.sources.scratch import create_session_folder

NUM_SHARDS = 40

# Per-row shard storage in addition to the text: an 8-byte ID and an 8-byte length.
ROW_OVERHEAD_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    span_count = F.size("lang_spans").cast("long").alias("n_stretches")
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", span_count)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts and a digest of its deduplicated text."""
    deduplicated_df = drop_duplicate_lines(_read_document_texts(spark, data_dir))
    digest = F.sha2(text_or_empty("text"), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Report each document's shard and slot, and the shard it would get with `num_shards + 1` shards."""
    text = text_or_empty("text")
    doc_stats_df = _read_document_texts(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(doc_stats_df, num_shards, ties=["size", "text_crc32"])
    return sharded_df.withColumn(
        "grown_shard", compute_shard_id("doc_id", num_shards + 1)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest ID among its near duplicates."""
    groups_df = find_near_duplicate_groups(_read_document_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory and report the records read back.

    If `target` is not given, the archives are written to a session-scoped temporary directory.
    """
    output_dir = target or str(create_session_folder(spark, "archives") / "pages")
    pages_df = read_corpus_table(spark, data_dir, "pages")
    write_archives(pages_df, output_dir, captured_at=scheduled_time(DEFAULT_RUN_DAY))
    records_df = read_archives(spark, output_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% `held_out` split.

    Documents labelled 1 are the trusted examples. Labels of 0 are ignored.
    """
    is_held_out = in_fold(0, 5)
    docs = _read_document_texts(spark, data_dir)
    trusted_df = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .filter(~is_held_out)
    )
    scored_df = score_quality(
        docs, fit_quality_model(docs.filter(~is_held_out), trusted_df)
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and leaked benchmark item, with its position and edit distance.

    Uncontaminated documents are omitted.
    """
    leaks_df = find_leaks(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    # With plain `inline`, Spark would search every text a second time to filter out clean documents.
    return leaks_df.select("doc_id", F.inline_outer("leaks")).filter(
        "edits IS NOT NULL"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the pattern matches, plus all spans."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_matches, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = _read_document_texts(spark, data_dir)
    pattern_matches = F.filter("spans", lambda span: span.by_pattern)
    return find_personal_data(docs, fit_tagger(labelled_examples(docs))).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def build_packing_layout(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    pieces_df = tokenize_into_pieces(docs, capacity)
    return pack_pieces(
        pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens"), capacity
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_layout` on all documents."""
    return build_packing_layout(_read_document_texts(spark, data_dir))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
