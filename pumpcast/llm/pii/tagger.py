"""A conditional random field (CRF) that tags PII using token shape features.

A token is a run of letters, a run of digits, or any other single character. Its shape encodes only
the token type, the digit count and any preceding whitespace. The tagger therefore learns formats
rather than values, and a small training set is enough.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.llm.methods.crf import ChainCrf, Features, fit_crf
from pumpcast.llm.pii.patterns import (
    KINDS,
    POSSIBLE_DIGIT_COUNTS,
    is_valid,
    find_pattern_spans,
)
from pumpcast.llm.support.arrays import (
    SpanHasher,
    distinct,
    segment_start_mask,
    splitmix64,
    lengths_to_segment_ids,
    run_offsets,
)
from pumpcast.llm.support.characters import DIGIT, MARK, SPACE, SYMBOL, CharacterBatch
from pumpcast.llm.support.columns import map_texts, text_or_empty
from pumpcast.llm.support.rows import hash_sample, repartition_if_small

# Limits on the training sample's row count and text length. Longer texts are skipped.
MAX_TRAINING_ROWS = 5_000
MAX_TRAINING_CHARS = 2_000

# Words that get their own shape because they appear in spelled-out email addresses.
CUE_WORDS = ("at", "dot", "com", "net", "org")

MAX_DIGITS = 20

# A token's features are the shape n-grams in these windows, given as inclusive relative offsets.
CONTEXT_RADIUS = 3
FEATURE_WINDOWS = (
    *((offset, offset) for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)),
    *((first, first + 1) for first in range(-CONTEXT_RADIUS, CONTEXT_RADIUS)),
    *((first, first + 2) for first in range(-CONTEXT_RADIUS, CONTEXT_RADIUS - 1)),
    (-CONTEXT_RADIUS, 0),
    (0, CONTEXT_RADIUS),
)

SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("by_pattern", pa.bool_()),
    ]
)


class Tokens:
    """A tokenized batch of texts, with token positions, token shapes and per-text `offsets`."""

    def __init__(self, texts: pa.Array):
        characters = CharacterBatch(texts)
        codes = characters.codes
        char_kinds = np.minimum(characters.kinds, MARK)
        is_boundary = (char_kinds[1:] != char_kinds[:-1]) | (char_kinds[1:] == SYMBOL)
        self.starts = np.flatnonzero(is_boundary & (char_kinds[1:] != SPACE)) + 1
        self.ends = np.flatnonzero(is_boundary & (char_kinds[:-1] != SPACE)) + 1
        self.origins = characters.offsets
        self.offsets = np.searchsorted(self.starts, self.origins)

        token_kinds = char_kinds[self.starts]
        lengths = self.ends - self.starts
        subtypes = np.where(token_kinds == SYMBOL, codes[self.starts], 0).astype(
            np.int64
        )
        subtypes[token_kinds == DIGIT] = np.minimum(
            lengths[token_kinds == DIGIT], MAX_DIGITS
        )
        for cue_id, word in enumerate(CUE_WORDS, 1):
            matches = np.flatnonzero(lengths == len(word))
            for i, letter in enumerate(word):
                matches = matches[codes[self.starts[matches] + i] | 0x20 == ord(letter)]
            subtypes[matches] = cue_id
        self.shapes = (
            subtypes << 3 | token_kinds << 1 | (char_kinds[self.starts - 1] == SPACE)
        ).view(np.uint64)

    def features(self) -> Features:
        """Return the features of each distinct context window. Windows never cross text boundaries."""
        positions = np.arange(len(self.shapes)) + CONTEXT_RADIUS * (
            lengths_to_segment_ids(np.diff(self.offsets)) + 1
        )
        padded_shapes = np.zeros(
            len(self.shapes) + CONTEXT_RADIUS * len(self.offsets), np.uint64
        )
        padded_shapes[positions] = self.shapes
        hasher = SpanHasher(padded_shapes)
        context_ids, unique_indices = distinct(
            hasher(positions - CONTEXT_RADIUS, positions + CONTEXT_RADIUS + 1)
        )
        centres = positions[unique_indices]
        hashes = [
            splitmix64(
                hasher(centres + first, centres + last + 1) + np.uint64(window_id)
            )
            for window_id, (first, last) in enumerate(FEATURE_WINDOWS)
        ]
        feature_context_ids = np.tile(np.arange(len(centres)), len(hashes))
        return Features(context_ids, feature_context_ids, np.concatenate(hashes))


def fit_tagger(
    labelled_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_chars: int = MAX_TRAINING_CHARS,
) -> ChainCrf:
    """Train the tagger on a bounded sample of rows with `text` and `(kind, start, end)` `spans`.

    Labels use BIO encoding: 0 is outside any span, followed by a begin and an inside label for each
    of `KINDS`. Null spans and unknown kinds are ignored. With no training rows, the tagger predicts
    no spans.
    """
    examples_df = labelled_df.select(text_or_empty("text").alias("text"), "spans")
    sample = hash_sample(
        examples_df.filter(F.length("text") <= max_chars), max_rows, "text"
    ).toArrow()
    tokens = Tokens(sample["text"].combine_chunks())
    labels = np.zeros(len(tokens.starts), np.int64)
    for text_index, spans in enumerate(sample["spans"].to_pylist()):
        token_slice = slice(*tokens.offsets[text_index : text_index + 2])
        starts = tokens.starts[token_slice] - tokens.origins[text_index]
        for span in spans or ():
            if span and span["kind"] in KINDS and None not in span.values():
                span_tokens = np.arange(
                    *np.searchsorted(starts, [span["start"], span["end"]])
                )
                labels[token_slice][span_tokens] = 2 * KINDS.index(span["kind"]) + 2
                labels[token_slice][span_tokens[:1]] -= 1
    hyperparams = {"slot_bits": 17, "penalty": 0.3, "iterations": 50}
    return fit_crf(
        tokens.features(), labels, tokens.offsets, 2 * len(KINDS) + 1, **hyperparams
    )


def detect_pii_spans(text: Column | str, tagger: ChainCrf) -> Column:
    """Return the `SPAN_TYPE` array column that `find_personal_data` adds."""

    def detect_batch(texts: pa.Array) -> pa.ListArray:
        spans_by_text = [[] for _ in range(len(texts))]
        for text_index, *span in _decode_spans(Tokens(texts), tagger):
            spans_by_text[text_index].append(span)
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        merged_spans = [
            (
                _merge_spans(text.as_py(), tagged_spans)
                if tagged_spans or is_candidate
                else []
            )
            for text, tagged_spans, is_candidate in zip(
                texts, spans_by_text, candidate_mask
            )
        ]
        return pa.array(merged_spans, pa.list_(SPAN_TYPE))

    return map_texts(text, detect_batch, pa.list_(SPAN_TYPE))


def find_personal_data(docs_df: DataFrame, tagger: ChainCrf) -> DataFrame:
    """Add the PII `spans` found in each full `text`, overwriting an existing column of that name.

    A span has a `kind`, `start` and `end` offsets in code points, and a `by_pattern` flag. Spans
    are sorted by kind, then start. All pattern matches are kept, and tagger spans are added if they
    overlap no pattern match and pass validation. A null or empty text has no spans, and duplicate
    rows are processed independently. Empty input returns no rows.
    """
    return repartition_if_small(docs_df).withColumn(
        "spans", detect_pii_spans("text", tagger)
    )


def redact(text_col: str = "text", spans_col: str = "spans") -> Column:
    """Replace each span in the text with its kind, such as `[EMAIL]`, merging overlapping spans."""

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array, spans_by_text: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans_by_text.to_pylist())
        return pa.array(
            [redact_text(*pair) if pair[1] else None for pair in pairs], pa.string()
        )

    return F.coalesce(
        F.arrow_udf(redact_batch, "string")(text_or_empty(text_col), spans_col),
        text_col,
    )


def _decode_spans(tokens: Tokens, tagger: ChainCrf) -> list[list[int]]:
    """Return `(text_index, kind_index, start, end)` for each span on the Viterbi paths."""
    labels = tagger.best_labels(tokens.features(), tokens.offsets)
    kind_indices = (labels - 1) >> 1
    runs = run_offsets(
        kind_indices, segment_start_mask(tokens.offsets) | (labels & 1 == 1)
    )
    is_span = kind_indices[runs[:-1]] >= 0
    first_tokens = runs[:-1][is_span]
    last_tokens = runs[1:][is_span] - 1
    text_indices = np.searchsorted(tokens.offsets, first_tokens, side="right") - 1
    bounds = (
        np.stack([tokens.starts[first_tokens], tokens.ends[last_tokens]])
        - tokens.origins[text_indices]
    )
    return np.column_stack([text_indices, kind_indices[first_tokens], *bounds]).tolist()


def _merge_spans(text: str, tagged_spans: list[list[int]]) -> list[tuple]:
    spans = [(*span, True) for span in find_pattern_spans(text)]
    is_matched = np.zeros(len(text), bool)
    for _, start, end, _ in spans:
        is_matched[start:end] = True
    spans += [
        (KINDS[kind_index], start, end, False)
        for kind_index, start, end in tagged_spans
        if not is_matched[start:end].any()
        and is_valid(KINDS[kind_index], text[start:end], POSSIBLE_DIGIT_COUNTS)
    ]
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
