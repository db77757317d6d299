"""Tests for tokenization and sequence packing, checked against the tokenizer and a naive packer."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pumpcast.llm.jobs import packed_documents
from pumpcast.llm.methods.shortest_pack import pack_histogram
from pumpcast.llm.packing import assemble_sequences, pack_pieces
from pumpcast.llm.tokens import DEFAULT_VOCABULARY, CachingEncoder, tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import collect_dicts


def get_tokenizer_path(name: str = DEFAULT_VOCABULARY) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_texts(texts, name: str = DEFAULT_VOCABULARY) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr("pumpcast.llm.tokens.REMEMBERED_WORDS", 2_000)
    rng = random.Random(1)
    encoder = CachingEncoder(get_tokenizer_path(name))
    fragments = [
        *"  \n\n\t\r.,.'sdx7é! \u0085 　漢😀\0\x1c",
        "'ll",
        "<|endoftext|>",
        "The",
    ]
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == encode_texts(texts, name)


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_matches_naive_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 65), seed + 1), k=300)
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if not pack_sizes or pack_sizes[0] + length > 64:
            pack_sizes.insert(0, 0)
        pack_sizes[0] += length

    patterns = pack_histogram(Counter(lengths), 64)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: count * pattern.packs for length, count in pattern.contents}
        )
    assert packed_counts == Counter(lengths)
    assert sorted(p.used for p in patterns for _ in range(p.packs)) == sorted(
        pack_sizes
    )


def test_sample_tokens_are_packed_exactly_once_with_little_padding(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    tokens_by_doc = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(docs["doc_id"], encode_texts(docs["text"]))
    }
    pieces = collect_dicts(packed_documents(spark, sample_dir))
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_tokens = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_lengths[piece["doc_id"]],
            len(doc_tokens),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            doc_tokens[piece["start"] :][: piece["length"]]
        )
        doc_lengths[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_lengths == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 2048
    )
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    pieces_df = tokenize_into_pieces(create_documents_df(spark, EDGE_CASE_ROWS), 100)
    conflicting_df = pieces_df.withColumns(
        dict.fromkeys(["offset", "row", "number", "copies"], F.lit("x"))
    )
    actual = Counter()
    for sequence in collect_dicts(
        assemble_sequences(pack_pieces(conflicting_df, 100), 100, pad_id=7)
    ):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        num_tokens = sum(piece["length"] for piece in sequence["pieces"])
        assert ids[num_tokens:] == [7] * (100 - num_tokens)
        for piece in sequence["pieces"]:
            actual[
                piece["doc_id"],
                piece["start"],
                *ids[piece["offset"] :][: piece["length"]],
            ] += 1
    expected_ids = [
        [*ids, 1] for ids in encode_texts(text for _, text in EDGE_CASE_ROWS)
    ]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 100])
        for (doc_id, _), ids in zip(EDGE_CASE_ROWS, expected_ids)
        for start in range(0, len(ids), 100)
    )


def test_raises_when_piece_exceeds_sequence_length(spark):
    with pytest.raises(PySparkException, match="from 1 to 8 tokens"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8)
