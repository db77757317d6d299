"""Word-level language identification with a conditional random field (CRF).

A word's features are its affixes, its character n-grams and its entry in a lexicon of common
words. Forward-backward computes per-language probabilities for every word, so mixed-language text
is labelled span by span. A document is assigned the language with the largest share of its words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.llm.methods.crf import ChainCrf, Features, fit_crf
from pumpcast.llm.support.arrays import (
    SpanHasher,
    distinct,
    segment_start_mask,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_struct_array,
    run_offsets,
    segment_sums,
)
from pumpcast.llm.support.characters import LOWER, MARK, CharacterBatch, WordSpans
from pumpcast.llm.support.columns import map_texts, text_or_empty
from pumpcast.llm.support.rows import unique_column_name, repartition_if_small

UNDETERMINED = "und"

# Training sample limits: total passages across all languages, and characters per passage.
MAX_PASSAGES = 1_600
PASSAGE_CHARS = 400

AFFIX_LENGTHS = (2, 3, 4)
NGRAM_LENGTHS = (1, 2, 3)

# Minimum occurrences in a language's passages for a word to be included in its lexicon.
LEXICON_MIN_COUNT = 3

# Training chains are concatenated segments: mean words per segment, and segments per chain.
SEGMENT_WORDS = 10
SEGMENTS_PER_CHAIN = 3

SPAN_TYPE = pa.struct(
    [("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("lang_spans", pa.list_(SPAN_TYPE)),
    ]
)


@dataclass
class Lexicon:
    """Sorted word hashes, each mapped to a hash of the set of languages in which it is common."""

    words: np.ndarray
    entries: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the lexicon entry for each word hash, or 0 for out-of-vocabulary words."""
        if not len(self.words):
            return np.zeros_like(hashes)
        indices = np.searchsorted(self.words, hashes) % len(self.words)
        return self.entries[indices] * (self.words[indices] == hashes)


@dataclass
class LanguageModel:
    """A model trained by `fit_language_model`. Its size depends on the sample, not the corpus."""

    languages: list[str]
    lexicon: Lexicon
    crf: ChainCrf

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a `PREDICTION_TYPE` struct for each text in the batch."""
        words = _words(texts)
        characters = words.characters
        marginals = self.crf.marginals(
            _extract_features(words, self.lexicon), words.offsets
        )
        language_scores = segment_sums(marginals, words.offsets) / np.maximum(
            words.counts, 1
        )
        has_letter = segment_sums(characters.kinds >= LOWER, characters.offsets) > 0
        language_names = pa.array([*self.languages, UNDETERMINED])

        labels = marginals.argmax(axis=0)
        span_bounds = run_offsets(labels, segment_start_mask(words.offsets))
        first_words = span_bounds[:-1]
        last_words = span_bounds[1:] - 1
        span_offsets = np.searchsorted(first_words, words.offsets)
        text_starts = np.repeat(characters.offsets[:-1], np.diff(span_offsets))
        starts = words.starts[first_words] - text_starts
        ends = words.ends[last_words] - text_starts
        return to_struct_array(
            PREDICTION_TYPE,
            language_names.take(
                np.where(
                    has_letter, language_scores.argmax(axis=0), len(self.languages)
                )
            ),
            np.round(language_scores.max(axis=0), 6) * has_letter,
            to_list_array(
                span_offsets,
                to_struct_array(
                    SPAN_TYPE, language_names.take(labels[first_words]), starts, ends
                ),
            ),
        )


def fit_language_model(
    labelled_df: DataFrame,
    max_passages: int = MAX_PASSAGES,
    passage_chars: int = PASSAGE_CHARS,
) -> LanguageModel:
    """Train a model on a bounded sample of `text` and `lang` rows collected to the driver.

    Each document has a single label, so language switches are synthesised by concatenating passage
    segments in order to learn the transitions. Rows with a null `text` or `lang` are excluded. If
    no rows remain, the model's only language is `und`.
    """
    sample = _sample_passages(labelled_df, max_passages, passage_chars)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    languages = languages.tolist() or [UNDETERMINED]
    words = _words(sample["text"].combine_chunks())
    labels = np.repeat(labels, words.counts)
    lexicon = _build_lexicon(words.hashes, labels)

    word_order, chain_offsets = _shuffle_segments(words.offsets)
    features = _extract_features(words, lexicon)
    features.types = features.types[word_order]
    crf = fit_crf(
        features,
        labels[word_order],
        chain_offsets,
        len(languages),
        slot_bits=17,
        penalty=3.0,
        iterations=25,
    )
    return LanguageModel(languages, lexicon, crf)


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct column with the three fields that `identify_languages` adds."""
    return map_texts(text, model.predict, PREDICTION_TYPE, chunk_bytes=1 << 20)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans`, replacing existing columns with those names.

    `score` is the expected fraction of words in the predicted language. `lang_spans` lists the
    single-language spans as `(lang, start, end)`, with offsets in code points. Texts that are null
    or contain no letters get `und` with score 0. Ties go to the language that sorts first. Only
    `text` is read, without truncation, and duplicate rows each get their own result. Empty input
    produces no rows.
    """
    prediction_col = unique_column_name(docs, "found")
    output_cols = {
        field.name: F.col(prediction_col)[field.name] for field in PREDICTION_TYPE
    }
    return (
        repartition_if_small(docs)
        .withColumn(prediction_col, predict_language("text", model))
        .withColumns(output_cols)
        .drop(prediction_col)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the unmodified rows in which one language covers at least `min_score` of the words.

    The default threshold keeps texts that are split evenly between two languages.
    """
    return repartition_if_small(docs).filter(
        predict_language("text", model)["score"] >= min_score
    )


def _sample_passages(
    labelled_df: DataFrame, max_passages: int, passage_chars: int
) -> pa.Table:
    """Sample documents by hash, roughly balanced across languages, and take one passage from each."""
    docs = labelled_df.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    language_counts = docs.groupBy("lang").count().limit(max_passages + 1).collect()
    if len(language_counts) > max_passages:
        raise ValueError(
            f"there are more languages than the {max_passages} passages to learn from"
        )
    if not language_counts:
        return (
            docs.limit(0).select("lang", text_or_empty("text").alias("text")).toArrow()
        )

    # Approximate a document's rank within its language as a random fraction of the document count.
    doc_count = F.create_map(
        *[F.lit(value) for pair in language_counts for value in pair]
    )[F.col("lang")]
    hashed_df = docs.filter("text != ''").select("*", F.xxhash64("text").alias("draw"))
    ranked_df = hashed_df.withColumn(
        "rank", F.shiftrightunsigned("draw", 32) / 2**32 * doc_count
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - passage_chars + 1, F.lit(1))) + 1
    )
    passage = text_or_empty(
        F.substring("text", start.cast("int"), passage_chars)
    ).alias("text")
    passages_df = ranked_df.filter(F.col("rank") < max_passages).select(
        "rank", "lang", passage
    )
    return (
        passages_df.distinct()
        .orderBy("rank", "lang", "text")
        .limit(max_passages)
        .toArrow()
    )


def _words(texts: pa.Array) -> WordSpans:
    return WordSpans(CharacterBatch(texts, lower_case=True), MARK)


def _build_lexicon(word_hashes: np.ndarray, labels: np.ndarray) -> Lexicon:
    language_hashes = splitmix64(labels)
    _, first_indices, counts = np.unique(
        word_hashes ^ language_hashes, return_index=True, return_counts=True
    )
    frequent_indices = first_indices[counts >= LEXICON_MIN_COUNT]
    vocabulary, word_ids = np.unique(word_hashes[frequent_indices], return_inverse=True)
    entries = np.zeros_like(vocabulary)
    np.add.at(entries, word_ids, language_hashes[frequent_indices])
    return Lexicon(vocabulary, entries)


def _extract_features(words: WordSpans, lexicon: Lexicon) -> Features:
    """Extract hashed features for each distinct word. N-grams may include a trailing space."""
    type_ids, word_indices = distinct(words.hashes)
    lengths = (words.ends - words.starts)[word_indices]
    starts = lengths_to_offsets(lengths + 1)[:-1]
    ends = starts + lengths
    code_points = words.characters.codes[
        concat_ranges(words.starts[word_indices], lengths + 1)
    ]
    code_points[ends] = ord(" ")
    hash_spans = SpanHasher(code_points)

    word_hashes = words.hashes[word_indices]
    word_features = [word_hashes, lexicon.look_up(word_hashes)]
    for length in AFFIX_LENGTHS:
        affix_lengths = np.minimum(length, lengths)
        word_features += [
            hash_spans(starts, starts + affix_lengths),
            hash_spans(ends - affix_lengths, ends),
        ]
    char_positions = concat_ranges(starts, lengths)
    char_type_ids = lengths_to_segment_ids(lengths)
    max_ends = ends[char_type_ids] + 1
    ngrams = [
        hash_spans(char_positions, np.minimum(char_positions + length, max_ends))
        for length in NGRAM_LENGTHS
    ]

    feature_type_ids = [np.arange(len(word_indices))] * len(word_features) + [
        char_type_ids
    ] * len(ngrams)
    salted_features = [
        splitmix64(values + np.uint64(template_id))
        for template_id, values in enumerate(word_features)
    ]
    return Features(
        type_ids,
        np.concatenate(feature_type_ids),
        np.concatenate(salted_features + ngrams),
    )


def _shuffle_segments(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split passages into segments, shuffle them, and return the word order and chain offsets."""
    rng = np.random.default_rng(0)
    starts = np.flatnonzero(
        segment_start_mask(offsets) | (rng.random(offsets[-1]) < 1 / SEGMENT_WORDS)
    )
    segment_order = rng.permutation(len(starts))
    lengths = np.diff(starts, append=offsets[-1])[segment_order]
    chain_offsets = np.append(
        lengths_to_offsets(lengths)[:-1:SEGMENTS_PER_CHAIN], offsets[-1]
    )
    return concat_ranges(starts[segment_order], lengths), chain_offsets
