"""A quality classifier trained on trusted documents and unlabelled web text.

No negative labels are required. The model learns how the corpus differs from the trusted documents
using surface-level text features that are independent of language and topic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.llm.methods.positive_unlabelled import LinearClassifier, fit_classifier
from pumpcast.llm.support.arrays import (
    SpanHasher,
    segment_start_mask,
    to_list_array,
    lengths_to_segment_ids,
    run_offsets,
    segment_sums,
    top_bits,
)
from pumpcast.llm.support.characters import (
    DIGIT,
    MARK,
    SPACE,
    SYMBOL,
    UPPER,
    CharacterBatch,
    WordSpans,
)
from pumpcast.llm.support.columns import map_texts
from pumpcast.llm.support.rows import hash_sample, repartition_if_small

# Maximum number of documents in each training sample (trusted and unlabelled).
MAX_EXAMPLES = 10_000

THRESHOLD = 0.3

SENTENCE_PUNCTUATION = [ord(char) for char in ".,;:?'’\"-()。，、"]

# An n-gram counts as repeated if it occurred earlier in the same segment of this many words.
SEGMENT_WORDS = 256

FEATURES = (
    "capital_share",
    "digit_share",
    "space_share",
    "odd_symbol_share",
    "doubled_symbol_share",
    "words_starting_with_no_letter",
    "words_ending_in_odd_symbol",
    "words_like_the_one_before",
    "repeated_words",
    "repeated_word_triples",
    "overlong_words",
    "has_letter",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per full text. Each feature is the square root of a ratio."""
    characters = CharacterBatch(texts)
    codes, kinds = characters.codes, characters.kinds
    words = WordSpans(characters, SYMBOL)
    is_symbol = kinds == SYMBOL
    is_unusual_symbol = is_symbol.copy()
    is_unusual_symbol[is_symbol] = ~np.isin(codes[is_symbol], SENTENCE_PUNCTUATION)

    char_masks = [
        kinds == UPPER,
        kinds == DIGIT,
        kinds == SPACE,
        is_unusual_symbol,
        is_symbol & (codes == np.roll(codes, 1)),
    ]
    word_masks = [
        kinds[words.starts] < MARK,
        is_unusual_symbol[words.ends - 1],
        (words.hashes == np.roll(words.hashes, 1)) & ~segment_start_mask(words.offsets),
        _mark_repeated_ngrams(words, 1),
        _mark_repeated_ngrams(words, 3),
        words.ends - words.starts > 30,
    ]
    ratios = [
        *(
            segment_sums(mask, characters.offsets) / (characters.lengths + 1)
            for mask in char_masks
        ),
        *(
            segment_sums(mask, words.offsets) / np.maximum(words.counts, 1)
            for mask in word_masks
        ),
        segment_sums(kinds > MARK, characters.offsets) > 0,
    ]
    return np.sqrt(np.column_stack(ratios))


def fit_quality_model(
    docs_df: DataFrame, trusted_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LinearClassifier:
    """Train the classifier on a corpus and a table of its known high-quality `doc_id`s.

    Only the features of two bounded samples are collected to the driver. Null IDs, and trusted IDs
    missing from the corpus, are not sampled. With no trusted documents, every text that contains a
    letter scores 0.5.
    """
    ids_df = docs_df.select("doc_id").dropna()
    ids_by_flag = {
        "is_trusted": ids_df.join(trusted_df, "doc_id", "left_semi"),
        "is_drawn": ids_df,
    }
    sample_dfs = [
        hash_sample(df, max_examples, "doc_id").withColumn(flag, F.lit(True))
        for flag, df in ids_by_flag.items()
    ]
    sampled_ids_df = sample_dfs[0].join(sample_dfs[1], "doc_id", "full").fillna(False)

    def featurize_batch(texts: pa.Array) -> pa.ListArray:
        offsets = np.arange(len(texts) + 1) * len(FEATURES)
        return to_list_array(offsets, pa.array(extract_text_features(texts).ravel()))

    features = map_texts("text", featurize_batch, pa.list_(pa.float64())).alias(
        "features"
    )
    sampled_docs_df = repartition_if_small(docs_df.select("doc_id", "text")).join(
        F.broadcast(sampled_ids_df), "doc_id"
    )
    grouped_by_id = sampled_docs_df.select("doc_id", *ids_by_flag, features).groupBy(
        "doc_id", *ids_by_flag
    )
    examples = (
        grouped_by_id.agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_classifier(
        *(feature_matrix[examples[flag].to_numpy()] for flag in ids_by_flag)
    )


def predict_quality(text: Column | str, model: LinearClassifier) -> Column:
    """Return a quality score from 0 to 1. Text that is null or has no letters scores 0."""

    def score_batch(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        return pa.array(
            model.scores(features) * features[:, FEATURES.index("has_letter")]
        )

    return map_texts(text, score_batch, pa.float64())


def score_quality(
    docs_df: DataFrame, model: LinearClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score >= threshold`), overwriting columns of those names.

    Only `text` is read, without truncation. Text that is null, empty or has no letters scores 0,
    and duplicate rows get the same score. Empty input returns no rows.
    """
    scored_df = repartition_if_small(docs_df).withColumn(
        "score", F.round(predict_quality("text", model), 9)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _mark_repeated_ngrams(words: WordSpans, ngram_size: int) -> np.ndarray:
    """Flag n-grams that repeat within a segment.

    The mask is in hash order within each segment, so use it for per-text counts, not word positions.
    """
    word_indices = np.arange(len(words.hashes))
    text_indices = lengths_to_segment_ids(words.counts)
    segment_ids = np.cumsum(
        (word_indices - words.offsets[text_indices]) % SEGMENT_WORDS == 0
    )
    ends = np.minimum(word_indices + ngram_size, words.offsets[text_indices + 1])
    ngram_keys = np.sort(
        segment_ids << 32 | top_bits(SpanHasher(words.hashes)(word_indices, ends), 32)
    )
    is_repeated = np.ones(len(ngram_keys), bool)
    is_repeated[run_offsets(ngram_keys)[:-1]] = False
    return is_repeated
