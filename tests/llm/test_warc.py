"""Round-trip tests for WARC archives. Pages, records and corruption cases are synthetic."""

import base64
import hashlib
import io
import random
import struct
import tracemalloc
from itertools import repeat
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pumpcast.llm.jobs import archived_pages
from pumpcast.llm.methods.warc_zstd import FRAME_MAGIC_BYTES, read_records
from pumpcast.llm.warc import read_archives, write_archives
from pumpcast.statements import load_statement
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    run_sql,
    collect_sorted_tuples,
)


def record(payload: bytes) -> bytes:
    """A response as another writer would make it."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    return (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2024\r\n"
        b"Content-Type: application/http;\r\n msgtype=response\r\nWARC-Payload-Digest: sha1:%s\r\n"
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n"
    ) % (base64.b32encode(hashlib.sha1(payload).digest()), len(block), block)


def test_sample_round_trips_and_is_readable_by_standard_zstd_decoder(
    spark, sample_dir, target
):
    expected = run_sql(sample_dir, load_statement("archived_pages"))
    assert_same_rows(archived_pages(spark, sample_dir, target), expected)

    record_count = 0
    for path in Path(target).glob("*.warc.zst"):
        data = path.read_bytes()
        magic, size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
        decompressed = decoder.stream_reader(
            io.BytesIO(data), read_across_frames=True
        ).read()
        record_count += decompressed.count(b"WARC/1.1\r\n")
    assert record_count == len(expected)


def test_round_trips_edge_case_rows_and_revisit_records(spark, target):
    rows = [*EDGE_CASE_ROWS, (3, "é" * 50), (2, "é" * 50), (None, "é" * 50)]
    rows += [(5, "x" * 99), (6, "x" * 99), (7, "\r\n\r\nWARC/1.1\r\n\r\n")]
    url = F.when(F.col("page_id") > 2, "https://a.example/é\r\nWARC-Type: x")
    pages_df = create_documents_df(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    write_archives(
        pages_df.withColumn("url", url),
        target,
        utc_timestamp("2024-03-04"),
        archive_bytes=500,
    )

    records_df = read_archives(spark, target)
    payloads = [(page_id, (html or "").encode()) for page_id, html in rows]
    expected = [
        (page_id, len(data), hashlib.sha256(data).hexdigest())
        for page_id, data in payloads
    ]
    assert collect_sorted_tuples(
        records_df, "page_id", "payload_bytes", "payload_digest"
    ) == sort_rows(expected)
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert collect_sorted_tuples(revisits_df, "page_id", "refers_to", "payload") == [
        (None, 2, None),
        (3, 2, None),
    ]
    original = records_df.filter("page_id = 2").first()
    assert (original.payload, original.url) == ("é".encode() * 50, "about:blank")
    assert (
        revisits_df.first().headers["warc-refers-to"]
        == original.headers["warc-record-id"]
    )


def test_reports_corrupt_records_and_continues_reading(spark, data_dir):
    samples = [record(generate_text(seed).encode()) for seed in range(200)]
    dictionary = zstandard.train_dictionary(2_000, samples)
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    valid_record = record(b"hello")
    cases = [
        (
            "Content-Length is not",
            compress(valid_record.replace(b"Length: 24", b"Length: 23")),
        ),
        ("lacks warc-date", compress(valid_record.replace(b"WARC-Date", b"Date"))),
        ("WARC version", compress(valid_record.replace(b"WARC/1.0", b"WARC/9.9"))),
        ("blank line", compress(valid_record[:-1])),
        ("match its digest", compress(valid_record.replace(b"hello", b"jello"))),
        ("checksum", compress(valid_record)[:-4] + b"oops"),
        ("more than 200000 bytes", compress(record(bytes(300_000)))),
        (None, struct.pack("<II", 0x184D2A51, 2) + b"xx" + compress(valid_record)),
        ("cut short", compress(valid_record)[:-5]),
    ]
    Path(data_dir, "a.warc.zst").write_bytes(
        dictionary_frame + b"".join(frame for _, frame in cases)
    )

    records_df = read_archives(spark, data_dir, strict=False, max_record_bytes=200_000)
    rows = collect_sorted_tuples(records_df, "frame_offset", "error", "payload")
    for (expected_error, _), (_, error, payload) in zip(cases, rows, strict=True):
        assert expected_error in error if expected_error else payload == b"hello"
    with pytest.raises(PySparkException, match="Content-Length is not"):
        read_archives(spark, data_dir).count()


@pytest.mark.parametrize("piece_bytes", [1, 3, 1_000])
def test_reader_resyncs_after_garbage_bytes_or_truncated_frame(piece_bytes):
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(
        record(b"hello")
    )
    segments = [
        valid_frame,
        b"stray" + FRAME_MAGIC_BYTES[:3],
        valid_frame,
        valid_frame[:-20],
        valid_frame,
        FRAME_MAGIC_BYTES,
    ]
    data = b"".join(segments)
    chunks = (
        data[start : start + piece_bytes] for start in range(0, len(data), piece_bytes)
    )
    actual = [
        (parsed.length, parsed.error is None) for parsed in read_records(chunks, 10_000)
    ]
    assert actual == [(len(segment), segment == valid_frame) for segment in segments]


def test_reader_streams_archive_with_bounded_memory():
    frame = zstandard.compress(record(random.Random(1).randbytes(100_000)))
    tracemalloc.start()
    valid_count = sum(
        parsed.error is None for parsed in read_records(repeat(frame, 1_000), 10**6)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert valid_count == 1_000 and peak_bytes < 20 * len(frame)


def test_preserves_magic_bytes_inside_frame_or_at_end_of_file(spark, data_dir):
    rng = random.Random(2)
    payload = b"".join(
        rng.randbytes(3_000) + FRAME_MAGIC_BYTES[: 1 + n % 4] for n in range(200)
    )
    frame = zstandard.compress(record(payload))
    assert frame.count(FRAME_MAGIC_BYTES) > 1
    for name, content in {
        "whole": frame * 2,
        "cut": frame + FRAME_MAGIC_BYTES,
        "empty": b"",
    }.items():
        Path(data_dir, f"{name}.warc.zst").write_bytes(content)
    actual = collect_sorted_tuples(
        read_archives(spark, data_dir, strict=False), "frame_offset", "payload"
    )
    assert actual == [
        (0, payload),
        (0, payload),
        (len(frame), None),
        (len(frame), payload),
    ]


def test_archives_written_in_batches_each_have_one_dictionary(
    spark, target, monkeypatch
):
    monkeypatch.setattr("pumpcast.llm.warc.BATCH_BYTES", 5_000)
    rows = [(page_id, generate_text(page_id)) for page_id in range(400)]
    pages_df = create_documents_df(spark, rows).selectExpr(
        "doc_id AS page_id", "NULL AS url", "text AS html"
    )
    write_archives(
        pages_df.coalesce(1), target, utc_timestamp("2024-03-04"), archive_bytes=20_000
    )

    archives = [path.read_bytes() for path in Path(target).glob("*.warc.zst")]
    assert len(archives) > 2
    assert {archive.rfind(struct.pack("<I", 0x184D2A5D)) for archive in archives} == {0}
    actual = collect_sorted_tuples(read_archives(spark, target), "page_id", "payload")
    assert actual == [(page_id, text.encode()) for page_id, text in rows]
