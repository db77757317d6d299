"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples

SYLLABLES = {
    "north": ["ka", "lo", "min", "ter", "us", "ko", "li", "nen"],
    "south": ["zé", "bra", "ção", "vi", "do", "gue", "pé", "ra"],
    "east": ["да", "ри", "мо", "ст", "ве", "ну", "ко", "ль"],
}

# Names that collide with the operators' intermediate or output columns, plus one containing a dot.
CONFLICTING_COLUMNS = [
    "row",
    "row_key",
    "found",
    "Leaks",
    "score",
    "shard",
    "number",
    "dropped",
    "a.b",
]


def generate_text(seed, num_words: int = 60, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(spark, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding extra columns with conflicting names."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).select(
        "*", *[F.lit("x").alias(name) for name in CONFLICTING_COLUMNS]
    )


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of `collect_sorted_tuples`."""
    return sorted(
        rows, key=lambda row: [(0,) if value is None else (1, value) for value in row]
    )


def assert_extra_columns_unchanged(
    df: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    extra_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in replaced
    ]
    assert set(collect_sorted_tuples(df, *extra_columns)) == {
        ("x",) * len(extra_columns)
    }


LONG_TEXT = generate_text("long", 200_000)

# Covers null and duplicate IDs, duplicate rows, and null, blank, unusual or very long texts.
EDGE_CASE_ROWS = [
    (None, generate_text("no id")),
    (None, None),
    (-1, None),
    (900, ""),
    (901, " \n\t\r\n"),
    (902, "12 + 34 = 46 ́"),
    (903, "\0İstanbul ẞ 😀 漢字 ΟΔΟΣ"),
    (904, generate_text("twice")),
    (904, generate_text("twice")),
    (904, generate_text("same id")),
    (2**62, LONG_TEXT),
]
