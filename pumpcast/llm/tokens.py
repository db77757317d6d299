"""Document tokenization using a `tokenizers` vocabulary file."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pumpcast.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_struct_array,
)
from pumpcast.llm.support.columns import map_texts
from pumpcast.llm.support.rows import repartition_if_small

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# A task clears its word cache once it holds more than this many entries.
REMEMBERED_WORDS = 600_000

WORDS_PER_CALL = 2_000

PIECE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    This is safe for byte-level BPE, where no token spans a word and the whitespace, period or
    comma after it. Other tokenizers bypass the cache and encode full texts.
    """

    def __init__(self, path: str | None = None):
        """Load the vocabulary, by default from `TOKENIZER_DIR`. Executors do not need the file."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        config_json = file.read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_splitting(json.loads(config_json))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
            return np.concatenate(ids), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )

        if len(self._words) > REMEMBERED_WORDS:
            self._words, self._ids = self._words[:0], self._ids[:0]
        (words, text_offsets), num_cached = _pretokenize(texts), len(self._words)
        # Dictionary indices follow first appearance, so cached words keep their indices.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, *self._encode_words(self._words[num_cached:])]
        )
        data, offsets = _to_buffers(self._ids.take(dict_encoded.indices[num_cached:]))
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = (
                words[start : start + WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            byte_lengths = (
                np.bincount(encoding.word_ids, minlength=len(batch))
                * TOKEN_ID_DTYPE.itemsize
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
            yield _from_buffers(
                pa.large_binary(), ids, lengths_to_offsets(byte_lengths)
            )


def tokenize_into_pieces(
    docs: DataFrame,
    max_tokens: int,
    tokenizer_path: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split the ids into `max_tokens` pieces.

    The last piece may be shorter. Each piece has `doc_id`, its `start` and `length` in tokens, the
    document's token count `doc_tokens`, and its `ids` as bytes. Null or empty text produces only
    `eos_token_id`. Rows with a null or duplicate `doc_id` are encoded normally, and other columns
    are not read.
    """
    encoder = CachingEncoder(tokenizer_path)

    def encode_and_split(texts: pa.Array) -> pa.ListArray:
        ids, offsets = encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_token_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // max_tokens)
        starts = concat_ranges(0, piece_counts) * max_tokens
        doc_tokens = token_counts[lengths_to_segment_ids(piece_counts)]
        lengths = np.minimum(doc_tokens - starts, max_tokens)
        id_bytes = _from_buffers(
            pa.large_binary(),
            ids,
            lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
        )
        return to_list_array(
            lengths_to_offsets(piece_counts),
            to_struct_array(PIECE_TYPE, starts, lengths, doc_tokens, id_bytes),
        )

    pieces = map_texts(
        "text", encode_and_split, pa.list_(PIECE_TYPE), chunk_bytes=4 << 20
    )
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", F.inline(pieces)
    )


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no token spans. Return the words and per-text word offsets."""
    data, offsets = _to_buffers(texts)
    # The only two-byte UTF-8 whitespace characters have the lead byte 0xC2.
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    ends_visible_char[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))

    next_byte = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[1:-1] |= is_lowercase[:-1] & (
        (next_byte == ord(".")) | (next_byte == ord(","))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _from_buffers(pa.large_string(), data, boundaries), np.searchsorted(
        boundaries, offsets
    )
