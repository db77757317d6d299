"""Five-stage pipeline from raw documents to the layout of packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the table directory. All stages
but the last preserve the input columns, whatever their names. Every stage processes texts without
truncation, treats null text as empty, and returns no rows for empty input. Ties are broken by the
smallest `doc_id`, with nulls last. Duplicate rows are processed independently until the third
stage deduplicates them.

Run as a script to write the sequences themselves: `spark-submit corpus_pipeline.py TABLES TARGET`.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.llm.decontamination import drop_contaminated
from pumpcast.llm.jobs import build_packing_layout, read_corpus_table
from pumpcast.llm.language import fit_language_model, filter_by_language_score
from pumpcast.llm.lines import drop_duplicate_lines
from pumpcast.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_pieces
from pumpcast.llm.simhash import drop_near_duplicates
from pumpcast.llm.tokens import tokenize_into_pieces
from pumpcast.session import build_session
from pumpcast.sources.paths import SharedPath
from pumpcast.sources.scratch import Scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters, or where no language covers 40% of the words.

    The model is trained on documents with a non-null `lang`. If there are none, only documents
    without letters are dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, and recompute `n_chars` if present."""
    deduplicated_df = drop_duplicate_lines(docs, count_columns=None)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a training sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    _, last_stage = STAGES[-1]
    with Scratch(spark) as scratch:
        docs = _build_clean_corpus(spark, sf_dir, scratch)
        return Scratch(spark).save(last_stage(spark, docs, sf_dir))


def write_sequences(spark: SparkSession, sf_dir: str, target: str) -> None:
    """Write the padded token ids of the sequences laid out by `run` to a new Parquet directory."""
    if SharedPath(spark, target).exists():
        raise FileExistsError(f"{target} exists already")
    with Scratch(spark) as scratch:
        pieces = tokenize_into_pieces(
            _build_clean_corpus(spark, sf_dir, scratch), SEQUENCE_TOKENS
        )
        assemble_sequences(pack_pieces(pieces)).write.parquet(target)


def main(argv: list[str] | None = None) -> None:
    """Parse command-line arguments and run `write_sequences`."""
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    write_sequences(build_session(), args.tables, args.target)


def _build_clean_corpus(
    spark: SparkSession, sf_dir: str, scratch: Scratch
) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main()
