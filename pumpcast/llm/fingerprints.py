"""Document fingerprinting based on locally consistent parsing.

A passage is parsed into the same phrases at every level regardless of its position, so the fraction
of phrase hashes that two texts share measures their overlap. A fingerprint is a fixed-size MinHash
sketch from which that fraction can be estimated. None of these operations requires a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.llm.methods.consistent_parsing import ParseLevel, parse
from pumpcast.llm.support.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_struct_array,
    top_bits,
)
from pumpcast.llm.support.columns import map_texts
from pumpcast.llm.support.rows import repartition_if_small

# Shorter phrases are common to all texts in a language and would inflate similarity.
MIN_PHRASE_CHARS = 10

# Fingerprint layout: an 8-byte hash of the full text, followed by two bytes per sketch bin.
BIN_BITS = 7
PHRASE_HASH_BYTES = 8

PHRASE_TYPE = pa.struct(
    [
        ("level", pa.int32()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("name", pa.int64()),
    ]
)

CHUNK_BYTES = 1 << 17


def fingerprint(text: Column | str, min_chars: int = MIN_PHRASE_CHARS) -> Column:
    """Compute the binary fingerprint of a full text of any length, treating null as empty.

    Phrase hashes are assigned to bins by their leading bits. Each bin stores 16 bits derived from
    its minimum hash, or 0 if the bin is empty.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        min_hashes = np.full((len(texts), 1 << BIN_BITS), 2**64 - 1, np.uint64)

        def update_bins(text_ids: np.ndarray, phrase_hashes: np.ndarray) -> None:
            hashes = splitmix64(phrase_hashes)
            np.minimum.at(
                min_hashes.ravel(),
                text_ids << BIN_BITS | top_bits(hashes, BIN_BITS),
                hashes,
            )

        for level in _parse_levels(texts):
            text_ids, phrase_indices = _find_long_phrases(level, min_chars)
            update_bins(text_ids, level.names[phrase_indices])
        non_empty_ids = np.flatnonzero(np.diff(level.offsets))
        update_bins(non_empty_ids, level.names)
        text_hashes = np.zeros((len(texts), 1), "<u8")
        text_hashes[non_empty_ids, 0] = splitmix64(level.names)

        bins = (min_hashes % np.uint64(0xFFFF) + (min_hashes != 2**64 - 1)).astype(
            "<u2"
        )
        rows = np.hstack([text_hashes.view(np.uint8), bins.view(np.uint8)])
        return pa.array([row.tobytes() for row in rows], pa.binary())

    return map_texts(text, compute_sketches, pa.binary(), CHUNK_BYTES)


def estimate_jaccard_similarity(left_col: str, right_col: str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprint columns.

    Identical texts, including empty ones, score 1. The result is null if either fingerprint is null.
    """
    bin_positions = F.lit(
        list(range(PHRASE_HASH_BYTES + 1, PHRASE_HASH_BYTES + (2 << BIN_BITS), 2))
    )

    def compare_bins(position: Column) -> Column:
        left_bin = F.substring(left_col, position, 2)
        right_bin = F.substring(right_col, position, 2)
        return F.when(left_bin != right_bin, 0).when(left_bin != F.lit(b"\0\0"), 1)

    match_flags = F.array_compact(F.transform(bin_positions, compare_bins))
    similarity = F.try_divide(
        F.size(F.array_remove(match_flags, 0)), F.size(match_flags)
    )
    return F.when(F.col(left_col) == F.col(right_col), 1.0).otherwise(similarity)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, replacing any existing column of that name.

    Identical texts, including those in duplicate rows, get identical fingerprints. Null is treated
    as an empty string. Only `text` is read. Empty input produces no rows.
    """
    return repartition_if_small(docs).withColumn("fingerprint", fingerprint("text"))


def compare_texts(df: DataFrame, text_col: str, *other_cols: str) -> DataFrame:
    """Fingerprint several text columns and compare the first with each of the others.

    Adds `<column>_fingerprint` for every given column and `<column>_likeness` for each of
    `other_cols`, replacing existing columns with those names. Every row, including duplicates, is
    compared independently.
    """
    fingerprint_cols = {name: f"{name}_fingerprint" for name in (text_col, *other_cols)}
    fingerprinted_df = df.withColumns(
        {column: fingerprint(name) for name, column in fingerprint_cols.items()}
    )
    similarity_cols = {
        f"{name}_likeness": estimate_jaccard_similarity(
            fingerprint_cols[text_col], fingerprint_cols[name]
        )
        for name in other_cols
    }
    return fingerprinted_df.withColumns(similarity_cols)


def extract_phrases(docs: DataFrame, min_chars: int = 100) -> DataFrame:
    """Return `doc_id` and the `PHRASE_TYPE` fields for each phrase of at least `min_chars` code points.

    Group by `name`, the phrase hash, to find passages shared across documents and their positions.
    """

    def list_phrases(texts: pa.Array) -> pa.ListArray:
        level_phrases = []
        for level_number, level in enumerate(_parse_levels(texts), 1):
            text_ids, phrase_indices = _find_long_phrases(level, min_chars)
            text_starts = level.bounds[level.offsets[text_ids]]
            spans = (
                level.bounds[phrase_indices] - text_starts,
                level.bounds[phrase_indices + 1] - text_starts,
            )
            hashes = level.names[phrase_indices].view(np.int64)
            level_phrases.append(
                np.stack([text_ids, *spans, hashes, np.full(len(hashes), level_number)])
            )
        # Deduplicate by span, since a phrase that is alone in its block reappears at the next level.
        _, first_indices = np.unique(
            np.hstack(level_phrases)[:3], axis=1, return_index=True
        )
        text_ids, starts, ends, hashes, levels = np.hstack(level_phrases)[
            :, first_indices
        ]
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return to_list_array(
            offsets, to_struct_array(PHRASE_TYPE, levels, starts, ends, hashes)
        )

    phrases = map_texts("text", list_phrases, pa.list_(PHRASE_TYPE), CHUNK_BYTES)
    return repartition_if_small(docs).select("doc_id", F.inline(phrases))


def _parse_levels(texts: pa.Array) -> Iterator[ParseLevel]:
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return parse(code_points, lengths_to_offsets([len(string) for string in strings]))


def _find_long_phrases(
    level: ParseLevel, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and phrase index of each phrase of at least `min_chars` code points."""
    phrase_indices = np.flatnonzero(np.diff(level.bounds) >= min_chars)
    return (
        lengths_to_segment_ids(np.diff(np.searchsorted(phrase_indices, level.offsets))),
        phrase_indices,
    )
