"""Packing of document pieces into fixed-length training sequences with little padding.

Only the histogram of piece lengths is collected to the driver. Shortest-pack-first converts it to
packing patterns, and each piece is assigned a position by its rank among pieces of the same length.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.llm.methods.shortest_pack import Pattern, pack_histogram
from pumpcast.llm.support.rows import number_rows
from pumpcast.llm.tokens import TOKEN_ID_DTYPE

SEQUENCE_TOKENS = 2048

# Pieces of a given length with ranks in [`first_rank`, `end_rank`) fill consecutive sequences,
# `copies` per sequence, laid out contiguously from `first_offset`.
PLACEMENT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "length",
        "first_rank",
        "end_rank",
        "copies",
        "first_sequence",
        "first_offset",
    )
)


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`, overwriting existing columns of those names.

    The input needs `doc_id`, `start` and `length`, as produced by `tokenize_into_pieces`; other
    columns are passed through. Sequence IDs start at 0, and each sequence is filled from offset 0
    without gaps. Pieces of equal length are ranked by `doc_id` (nulls first) and `start`, and
    duplicates are kept. A null or out-of-range length raises an error. Empty input returns no rows.
    """
    validated_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(F.raise_error(f"a piece must have from 1 to {capacity} tokens"))
    ranked_df = number_rows(
        pieces_df.withColumn("length", validated_length), "length", ["doc_id", "start"]
    )
    histogram = dict(ranked_df.groupBy("row.length").count().collect())
    # Safe to broadcast: there are at most three patterns per length, regardless of the piece count.
    placements_df = pieces_df.sparkSession.createDataFrame(
        _build_placement_table(pack_histogram(histogram, capacity))
    )

    join_condition = F.expr(
        "row.length = length AND number >= first_rank AND number < end_rank"
    )
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id", F.expr("first_sequence + (number - first_rank) DIV copies")
        )
        .withField(
            "offset", F.expr("first_offset + (number - first_rank) % copies * length")
        )
    )
    joined_df = ranked_df.join(F.broadcast(placements_df), join_condition)
    return joined_df.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(
    packed_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity` and `pieces` for attention masks."""
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("all")
    )
    token_ids = F.aggregate(
        "all.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    return sequences_df.select(
        "sequence_id",
        F.call_function(
            "rpad", token_ids, F.lit(capacity * TOKEN_ID_DTYPE.itemsize), padding
        ).alias("ids"),
        F.transform("all", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _build_placement_table(patterns: list[Pattern]) -> pa.Table:
    rows = []
    placed_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.contents:
            first_rank = placed_counts[length]
            placed_counts[length] += copies * pattern.packs
            rows.append(
                (length, first_rank, placed_counts[length], copies, sequence_id, offset)
            )
            offset += length * copies
        sequence_id += pattern.packs
    return pa.Table.from_pylist(
        [dict(zip(PLACEMENT_SCHEMA.names, row)) for row in rows], PLACEMENT_SCHEMA
    )
