"""Detect exact and approximate copies of benchmark items in documents.

Texts are compared as sequences of lowercase words, without punctuation. Item-sized windows are
embedded with random walks (CGK embedding) and hashed on sampled coordinates, with enough
repetitions to reach a target recall. Windows that share a hash key with an item are verified by
exact edit distance to the whole item, so there are no false positives and exact copies are never
missed.

Documents are searched within their partitions, without a shuffle. The benchmark is sent to tasks
in blocks of bounded size. With multiple blocks, each requires a pass over the documents; those
passes write only their matches, which are then joined back once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.llm.methods.cgk import WalkHashes, find_best_match
from pumpcast.llm.support.arrays import (
    GOLDEN_GAMMA,
    SpanHasher,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slice_by_budget,
    concat_ranges,
    top_bits,
)
from pumpcast.llm.support.characters import DIGIT, CharacterBatch, WordSpans
from pumpcast.llm.support.columns import map_texts, text_or_empty
from pumpcast.llm.support.rows import (
    wrap_with_row_key,
    unique_column_name,
    repartition_if_small,
)
from pumpcast.operators.joins import skew_join, union_all
from pumpcast.sources.scratch import Scratch

# Each item uses the largest window size that does not exceed its length. Items longer than the
# maximum are hashed in parts, at least one of which has at most its proportional share of edits.
WINDOW_SIZES = np.array([1, 2, 3, 4, 6, 8, 10, 12, 15, 20, 25, 32, 40, 50, 64])

WINDOW_BATCH_SIZE = 512

# Items generated from one template share hash keys, so all collide with any text that quotes it.
# Collisions are therefore enumerated and verified in batches of about this size. None are dropped.
PAIRS_AT_ONCE = 100_000

BENCHMARK_ITEM_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])

LEAK_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("is_whole", pa.bool_()),
        ("edits", pa.int32()),
        ("start", pa.int32()),
        ("end", pa.int32()),
    ]
)


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Match thresholds and search parameters for benchmark leak detection."""

    # Maximum word substitutions, insertions and deletions, as a fraction of the item's length.
    edit_rate: float = 0.2
    # Target recall for copies at the maximum edit rate. Closer copies have higher recall.
    recall: float = 0.99
    # Shorter items are ignored, since common phrases are not evidence of contamination.
    min_item_words: int = 4
    # Shorter items must match exactly. Item lines at least this long also match on their own.
    min_passage_words: int = 10
    # Maximum benchmark characters indexed at a time. A longer item gets its own block.
    block_chars: int = 8_000_000

    def __post_init__(self):
        if not (0 <= self.edit_rate <= 0.3 and 0 < self.recall < 1):
            raise ValueError(
                "edit_rate must be from 0 to 0.3, and recall between 0 and 1"
            )

    def allowed_edits(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance that counts as a match for each passage length."""
        return (word_counts * self.edit_rate + 1e-9).astype(np.int64) * (
            word_counts >= self.min_passage_words
        )


@dataclass
class _WindowTable:
    """Lookup table from sorted hash keys to passage parts, for one window size."""

    walks: WalkHashes
    edits: int
    keys: np.ndarray
    parts: np.ndarray

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (window index in `starts`, part) pairs that share a hash key."""
        for offset in range(0, len(starts), WINDOW_BATCH_SIZE):
            keys = self.walks.keys(
                symbols, starts[offset : offset + WINDOW_BATCH_SIZE]
            ).T
            lows = np.searchsorted(self.keys, keys)
            hits = self.keys.take(lows, mode="clip") == keys
            windows = offset + np.nonzero(hits)[0]
            lows = lows[hits]
            counts = np.searchsorted(self.keys, keys[hits], side="right") - lows
            for batch in slice_by_budget(counts, PAIRS_AT_ONCE):
                parts = self.parts[concat_ranges(lows[batch], counts[batch])]
                pairs = np.unique(
                    np.repeat(windows[batch], counts[batch]) << 32 | parts
                )
                yield np.stack(np.divmod(pairs, 1 << 32))


class BenchmarkIndex:
    """Hash index for one benchmark block. The indexed passages are items and their long lines."""

    def __init__(self, items: pa.Table, config: LeakDetectionConfig):
        texts = items["text"].combine_chunks()
        lines = pc.split_pattern(texts, "\n")
        item_indices = np.concatenate(
            [np.arange(len(texts)), pc.list_parent_indices(lines).to_numpy()]
        )
        words = _words(pa.concat_arrays([texts, lines.flatten()]))
        is_whole = np.arange(len(item_indices)) < len(texts)
        is_line = (words.counts >= config.min_passage_words) & (
            words.counts < words.counts[item_indices]
        )
        is_indexed = np.where(
            is_whole, words.counts >= max(config.min_item_words, 1), is_line
        )

        self._symbols = words.hashes
        self._item_ids = items["item_id"].to_pylist()
        self._item_of = item_indices[is_indexed].tolist()
        self._is_whole = is_whole[is_indexed].tolist()
        self._starts = words.offsets[:-1][is_indexed]
        self._lengths = words.counts[is_indexed]
        self._allowed = config.allowed_edits(self._lengths)

        self._pair_bits = (32 * len(self._symbols) + 1).bit_length()
        self._has_pair = np.zeros(1 << self._pair_bits, bool)
        self._has_pair[self._pair_slots(self._symbols)] = True

        part_counts = -(-self._lengths // WINDOW_SIZES[-1])
        self._passage_of = lengths_to_segment_ids(part_counts)
        passage_lengths = self._lengths[self._passage_of]
        num_parts = part_counts[self._passage_of]
        self._part_offsets = (
            concat_ranges(0, part_counts) * passage_lengths // num_parts
        )
        part_lengths = (
            concat_ranges(1, part_counts) * passage_lengths // num_parts
            - self._part_offsets
        )
        part_edits = self._allowed[self._passage_of] * part_lengths // passage_lengths
        window_sizes = WINDOW_SIZES[
            np.searchsorted(WINDOW_SIZES, part_lengths, side="right") - 1
        ]
        self._tables = [
            self._table(
                np.flatnonzero(window_sizes == size), size, part_edits, config.recall
            )
            for size in np.unique(window_sizes).tolist()
        ]

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the best match for every item found in each text, as `LEAK_TYPE` structs."""
        words = _words(texts)
        # Zero-pad each text so that no window spans two texts.
        text_offsets = lengths_to_offsets(words.counts + WINDOW_SIZES[-1])
        symbols = np.zeros(text_offsets[-1], np.uint64)
        symbols[concat_ranges(text_offsets[:-1], words.counts)] = words.hashes

        leaks = [{} for _ in range(len(texts))]
        batches = _coalesce_batches(self._candidates(symbols))
        regions = chain.from_iterable(
            self._regions(*pairs, text_offsets) for pairs in batches
        )
        for text_idx, passage, low, high in regions:
            pattern = self._symbols[self._starts[passage] :][
                : self._lengths[passage]
            ].tolist()
            edits, end = find_best_match(pattern, symbols[low:high].tolist())
            if edits > self._allowed[passage]:
                continue
            _, length = find_best_match(
                pattern[::-1], symbols[low : low + end][::-1].tolist()
            )
            last_word = words.offsets[text_idx] + low + end - 1 - text_offsets[text_idx]
            span = np.array(
                [words.starts[last_word - length + 1], words.ends[last_word]]
            )
            span -= words.characters.offsets[text_idx]
            rank, item = (not self._is_whole[passage], edits, *span), self._item_of[
                passage
            ]
            leaks[text_idx][item] = min(rank, leaks[text_idx].get(item, rank))
        rows = [
            [
                (self._item_ids[item], not is_line, *rest)
                for item, (is_line, *rest) in text_leaks.items()
            ]
            for text_leaks in leaks
        ]
        return pa.array(rows, pa.list_(LEAK_TYPE))

    def _pair_slots(self, symbols: np.ndarray) -> np.ndarray:
        return top_bits(
            symbols[:-1] * np.uint64(GOLDEN_GAMMA) + symbols[1:], self._pair_bits
        )

    def _table(
        self, parts: np.ndarray, window_size: int, part_edits: np.ndarray, recall: float
    ) -> _WindowTable:
        max_edits = int(part_edits[parts].max())
        walks = WalkHashes.reaching(window_size, max_edits, recall)
        starts = self._starts[self._passage_of[parts]] + self._part_offsets[parts]
        keys = walks.keys(self._symbols, starts).ravel()
        order = np.argsort(keys)
        part_ids = parts[order % len(parts)].astype(np.int32)
        return _WindowTable(walks, max_edits, keys[order], part_ids)

    def _candidates(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of candidate (window start, part) pairs from hash collisions.

        An edit breaks at most two word bigrams, so windows sharing too few bigrams with the
        benchmark cannot match and are pruned before embedding. Duplicate windows are embedded once.
        """
        bigram_cumsum = lengths_to_offsets(
            self._has_pair[self._pair_slots(symbols)]
        ).astype(np.int32)
        span_hasher = SpanHasher(symbols)
        num_windows = len(symbols) - WINDOW_SIZES[-1]
        for table in self._tables:
            num_bigrams = table.walks.size - 1
            bigram_hits = (
                bigram_cumsum[num_bigrams : num_windows + num_bigrams]
                - bigram_cumsum[:num_windows]
            )
            starts = np.flatnonzero(bigram_hits >= num_bigrams - 2 * table.edits)
            starts = starts[symbols[starts] != 0]
            hashes = span_hasher(starts, starts + table.walks.size)
            starts = starts[np.argsort(hashes)]
            _, first_indices, occurrences = np.unique(
                np.sort(hashes), return_index=True, return_counts=True
            )
            for windows, parts in table.collisions(symbols, starts[first_indices]):
                lows = first_indices[windows]
                counts = occurrences[windows]
                for batch in slice_by_budget(counts, PAIRS_AT_ONCE):
                    occurrence_starts = starts[
                        concat_ranges(lows[batch], counts[batch])
                    ]
                    yield np.stack(
                        [occurrence_starts, np.repeat(parts[batch], counts[batch])]
                    )

    def _regions(
        self, starts: np.ndarray, parts: np.ndarray, text_offsets: np.ndarray
    ) -> list[list[int]]:
        """Return the `(text_idx, passage, low, high)` regions to verify, merging overlaps."""
        passages = self._passage_of[parts]
        text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
        lengths = self._lengths[passages]
        margin = self._allowed[passages] + np.minimum(lengths, WINDOW_SIZES[-1]) // 2
        passage_starts = starts - self._part_offsets[parts]
        lows = np.maximum(passage_starts - margin, text_offsets[text_indices])
        highs = np.minimum(
            passage_starts + lengths + margin,
            text_offsets[text_indices + 1] - WINDOW_SIZES[-1],
        )

        order = np.lexsort((highs, lows, passages))
        text_indices, passages, lows, highs = np.stack(
            [text_indices, passages, lows, highs]
        )[:, order]
        is_start = np.ones(len(order), bool)
        is_start[1:] = (passages[1:] != passages[:-1]) | (lows[1:] > highs[:-1])
        merged = [
            text_indices[is_start],
            passages[is_start],
            lows[is_start],
            highs[np.roll(is_start, -1)],
        ]
        return np.column_stack(merged).tolist()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add a column listing the `benchmark` items (`item_id`, `text`) found anywhere in `text`.

    The output array is sorted by item and replaces any column of the same name. Each entry has
    `item_id`, `is_whole` (false if only a line of the item matched), `edits` in words, and `start`
    and `end` in code points. Among multiple matches, whole-item matches are preferred, then the
    fewest edits, then the earliest position. Null or empty texts and items never match, and an
    empty benchmark yields no matches. Duplicate items count once, while different items sharing an
    id are each searched for. Duplicate documents are each searched, and empty input yields no rows.
    """
    blocks = iter_benchmark_blocks(benchmark, config.block_chars)
    first_blocks = list(islice(blocks, 2))
    if len(first_blocks) > 1:
        return _find_leaks_by_block(
            repartition_if_small(docs), chain(first_blocks, blocks), config, output_col
        )
    leaks = _search_block("text", first_blocks[0], config)
    return repartition_if_small(docs).withColumn(
        output_col, F.sort_array(F.array_distinct(leaks))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a match, leaving the others unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        find_leaks(docs, benchmark, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def iter_benchmark_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[pa.Table]:
    """Stream distinct, sorted items to the driver in blocks. Empty input yields one empty block."""
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty("text").alias("text")
    )
    block, num_chars = [], 0
    for item in (
        items.distinct().orderBy(*BENCHMARK_ITEM_SCHEMA.names).toLocalIterator()
    ):
        if block and num_chars + len(item.text) > block_chars:
            yield pa.Table.from_pylist(block, BENCHMARK_ITEM_SCHEMA)
            block, num_chars = [], 0
        block.append(item.asDict())
        num_chars += len(item.text) + 1
    yield pa.Table.from_pylist(block, BENCHMARK_ITEM_SCHEMA)


def _coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small batches of pairs so that windows in one region are verified together."""
    buffer, num_pairs = [], 0
    for batch in batches:
        buffer.append(batch)
        num_pairs += batch.shape[1]
        if num_pairs >= PAIRS_AT_ONCE:
            yield np.hstack(buffer)
            buffer, num_pairs = [], 0
    if buffer:
        yield np.hstack(buffer)


def _words(texts: pa.Array) -> WordSpans:
    return WordSpans(CharacterBatch(texts, lower_case=True), DIGIT)


def _search_block(
    text_col: str, block: pa.Table, config: LeakDetectionConfig
) -> Column:
    return map_texts(
        text_col,
        BenchmarkIndex(block, config).search,
        pa.list_(LEAK_TYPE),
        chunk_bytes=1 << 20,
    )


def _find_leaks_by_block(
    docs: DataFrame,
    blocks: Iterable[pa.Table],
    config: LeakDetectionConfig,
    output_col: str,
) -> DataFrame:
    keyed_df = wrap_with_row_key(docs)

    def find_block_matches(block: pa.Table) -> DataFrame:
        leak = F.explode_outer(_search_block("row.text", block, config)).alias("leak")
        return keyed_df.select("row_key", leak).filter("leak IS NOT NULL")

    with Scratch(docs.sparkSession) as scratch:
        matches_df = union_all(
            scratch.save(find_block_matches(block)) for block in blocks
        )
        grouped_df = matches_df.groupBy("row_key").agg(
            F.sort_array(F.collect_set("leak")).alias("leaks")
        )
        leaks_df = Scratch(docs.sparkSession).save(grouped_df)
    row = F.col("row").withField(output_col, F.coalesce("leaks", F.array()))
    return (
        skew_join(keyed_df, leaks_df, ["row_key"], "left")
        .select(row.alias("row"))
        .select("row.*")
    )
