"""Write web pages to `.warc.zst` archives and read those archives as a DataFrame.

Tasks handle compression and decoding, while Spark's built-in file writer and reader handle I/O.
Archives can therefore live on any file system Spark supports, and task retries leave no duplicate
output. Both reads and writes are streamed, so an archive may be larger than a task's memory.
"""

import base64
import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, cycle, groupby, islice
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pumpcast.llm.methods.warc_zstd import (
    FRAME_MAGIC_BYTES,
    SKIPPABLE_MAGICS,
    CorruptArchiveError,
    Record,
    build_dictionary_frame,
    format_record,
    read_records,
    build_skippable_frame,
    split_message,
)
from pumpcast.llm.support.rows import wrap_with_row_key, repartition_if_small
from pumpcast.operators.joins import skew_join, salted_join
from pumpcast.sources.paths import SharedPath
from pumpcast.sources.scratch import Scratch

ARCHIVE_SUFFIX = ".warc.zst"

# Smaller payloads are not deduplicated, since the revisit headers would cancel out the savings.
MIN_REVISIT_BYTES = 100

# Approximate size at which to roll over to a new archive. Each archive is read by a single task.
ARCHIVE_BYTES = 256 << 20

MAX_RECORD_BYTES = 1 << 30
BATCH_BYTES = 4 << 20

# Each task trains a compression dictionary of this size on prefixes of its first records.
DICTIONARY_BYTES = 32 << 10
TRAINING_RECORDS = 256
TRAINING_RECORD_BYTES = 8 << 10

PLACEHOLDER_URL = "about:blank"
URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# These options make Spark's text reader skip decompression and return one row per chunk between
# frame magic numbers. The encoding applies only to the line separator.
PASSTHROUGH_READ_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ARCHIVE_SUFFIX,
    # The same option under its name in the shaded Hadoop client that Spark ships.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ARCHIVE_SUFFIX,
    "encoding": "ISO-8859-1",
    "lineSep": FRAME_MAGIC_BYTES.decode("ISO-8859-1"),
}

RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("frame_offset", pa.int64()),
        ("frame_length", pa.int64()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("error", pa.string()),
    ]
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html`. `output_dir` must not exist.

    Among pages with the same payload of at least `min_revisit_bytes`, those with the smallest
    `page_id` become response records and the rest become revisit records. A null id sorts last, a
    null `html` is an empty payload, and a null `url` is `about:blank`. Duplicate rows each get a
    record, payloads are never truncated, and other columns are not read. Empty input creates a
    directory with no archives.
    """
    spark = pages.sparkSession
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    keyed_df = wrap_with_row_key(
        repartition_if_small(pages).select("page_id", url, payload),
        "page_id",
        "payload",
    )
    part_bytes = min(archive_bytes, BATCH_BYTES)
    parts_per_archive = archive_bytes // part_bytes

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_dicts = (
            page.as_py() for batch in batches for page in batch.to_struct_array()
        )
        records = (_format_page_record(page, date) for page in page_dicts)
        for content in _compress_records(records, part_bytes, parts_per_archive):
            yield pa.record_batch({"content": [content]})

    with Scratch(spark) as scratch:
        revisits = scratch.save(_find_revisits(keyed_df, min_revisit_bytes, scratch))
        with_originals = skew_join(keyed_df, revisits, ["row_key"], "left").select(
            "row.*", "original"
        )
        parts = with_originals.mapInArrow(encode_partition, "content binary").select(
            F.col("content").cast("string")
        )
        # The text writer passes bytes through and appends the line separator to each row (one
        # archive part). An empty skippable frame is the only separator that the format allows.
        parts.write.option("maxRecordsPerFile", parts_per_archive).text(
            output_dir,
            compression="none",
            lineSep=build_skippable_frame(SKIPPABLE_MAGICS[0]).decode(),
        )
    for file in SharedPath(spark, output_dir).children():
        if file.name.endswith(".txt") and file.size():
            file.rename(file.name.removesuffix(".txt") + ARCHIVE_SUFFIX)


def read_archives(
    spark: SparkSession,
    input_dir: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the archives under `input_dir` as one `RECORD_SCHEMA` row per record, plus page ids.

    Frames, required headers, lengths and payload digests are validated. A corrupt record fails the
    query if `strict` is set. Otherwise it produces a row with only its location and `error`, and
    reading continues. `payload_digest` is the hex SHA-256. A revisit record has no `payload`, but
    carries the size and digest of the original. `page_id` and `refers_to` are null in archives
    written by other tools. Archives can be any size, and an empty file or directory has no rows.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, chunks in _iter_archives(batches):
            for record in read_records(chunks, max_record_bytes):
                location = {
                    "frame_offset": record.offset,
                    "frame_length": record.length,
                }
                rows.append(
                    {"archive": path, **location, **_extract_record_fields(record)}
                )
                if strict and "error" in rows[-1]:
                    raise CorruptArchiveError(
                        f"{path}, byte {record.offset}: {rows[-1]['error']}"
                    )
                buffered_bytes += record.length + len(record.block)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    reader = spark.read.options(**PASSTHROUGH_READ_OPTIONS)
    records_df = (
        reader.text(
            input_dir, pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
        )
        .select(
            "_metadata.file_path", "_metadata.file_size", F.col("value").cast("binary")
        )
        .mapInArrow(decode_partition, from_arrow_schema(RECORD_SCHEMA))
    )
    id_headers = {"page_id": "warc-page-id", "refers_to": "warc-refers-to-page-id"}
    return records_df.withColumns(
        {
            name: F.col("headers")[header].try_cast("long")
            for name, header in id_headers.items()
        }
    )


def _find_revisits(keyed_df: DataFrame, min_bytes: int, scratch: Scratch) -> DataFrame:
    """Return `row_key` and `original` for pages with a duplicate payload, without shuffling it."""
    digests = scratch.save(
        keyed_df.where(F.length("row.payload") >= min_bytes).select(
            "row_key", "row.url", F.sha2("row.payload", 256).alias("digest")
        )
    )
    page = F.struct(F.col("row_key.id").alias("page_id"), "url")
    originals = digests.groupBy("digest").agg(
        F.min(page).alias("original"), F.count("*").alias("n")
    )
    duplicates = salted_join(digests, originals.where("n > 1"), ["digest"])
    return (
        duplicates.where("row_key.id != original.page_id")
        .select("row_key", "original")
        .distinct()
    )


def _target_uri(page: dict) -> str:
    return quote(page["url"] or PLACEHOLDER_URL, safe=URL_SAFE_CHARS)


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{_target_uri(page)} {page['page_id']} {digest} {date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha256(payload).hexdigest()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += b"Content-Length: %d\r\n\r\n" % len(payload)
    return format_record(headers, http_headers if original else http_headers + payload)


def _compress_records(
    records: Iterator[bytes], part_bytes: int, parts_per_archive: int
) -> Iterator[bytes]:
    """Compress each record separately. Each archive's first part starts with the dictionary."""
    training_records = list(islice(records, TRAINING_RECORDS))
    dictionary = _train_dictionary(
        [record[:TRAINING_RECORD_BYTES] for record in training_records]
    )
    dictionary_frame = build_dictionary_frame(dictionary) if dictionary else b""
    prefixes = cycle([dictionary_frame] + [b""] * (parts_per_archive - 1))
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = bytearray()
    for record in chain(training_records, records):
        frames += compressor.compress(record)
        if len(frames) >= part_bytes:
            yield next(prefixes) + frames
            frames.clear()
    if frames:
        yield next(prefixes) + frames


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a zstd dictionary. With too little data, return None to compress without one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _iter_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield the path and byte stream of each archive in a partition, in order."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (path, file_size), file_rows in groupby(rows, lambda row: row[:2]):
        yield path, _restore_separators((chunk for _, _, chunk in file_rows), file_size)


def _restore_separators(
    chunks: Iterable[bytes], remaining_bytes: int
) -> Iterator[bytes]:
    """Reinsert the separators the reader stripped, including any within a frame or at EOF."""
    separator = b""
    for chunk in chunks:
        yield separator + chunk
        remaining_bytes -= len(separator) + len(chunk)
        separator = FRAME_MAGIC_BYTES
    yield FRAME_MAGIC_BYTES[:remaining_bytes]


def _extract_record_fields(record: Record) -> dict:
    """Return the columns derived from a record's content, or only `error` if it is corrupt."""
    if record.error:
        return {"error": record.error}
    headers = record.headers
    payload = record.block
    http_headers = {}
    try:
        if payload and headers.get("content-type", "").startswith("application/http"):
            _, http_headers, payload = split_message(payload)
        algorithm, expected_digest = _parse_payload_digest(headers)
    except ValueError as exc:
        return {"error": str(exc)}

    record_type = headers["warc-type"]
    row = {
        "record_type": record_type,
        "url": headers.get("warc-target-uri"),
        "headers": headers,
    }
    if record_type == "revisit":
        size = http_headers.get("content-length", "")
        row["payload_bytes"] = (
            int(size) if size.isdecimal() and len(size) < 19 else None
        )
        return row | {
            "payload_digest": expected_digest.hex() if algorithm == "sha256" else None
        }
    digest = hashlib.sha256(payload)
    if algorithm and "warc-truncated" not in headers:
        actual = digest if algorithm == "sha256" else hashlib.new(algorithm, payload)
        if actual.digest() != expected_digest:
            return {"error": "the payload does not match its digest"}
    row["payload_digest"] = digest.hexdigest()
    return row | {"payload": payload, "payload_bytes": len(payload)}


def _parse_payload_digest(headers: dict[str, str]) -> tuple[str | None, bytes]:
    """Parse the payload digest header into its algorithm and value, decoding hex or base32."""
    algorithm, _, value = headers.get("warc-payload-digest", "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("sha1", "sha256", "sha512"):
        return None, b""
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
