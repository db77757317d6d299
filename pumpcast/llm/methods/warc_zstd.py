"""Encoding and decoding of Zstandard-compressed WARC archives (ISO 28500). Runs inside Spark tasks.

An archive may start with a skippable frame that holds a dictionary. Each record is then one frame.
Other skippable frames contain no records and are ignored.
"""

import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import zstandard

# Magic numbers of the Zstandard format (RFC 8878) and of the WARC dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

FRAME_MAGIC_BYTES = struct.pack("<I", FRAME_MAGIC)

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-record-id", "warc-date", "warc-type", "content-length")
HEADER_TERMINATOR = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when archive data is malformed."""


@dataclass
class Record:
    """A frame's byte range in its archive, with either the parsed record or an error message."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    error: str | None = None


def build_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """Build a frame that Zstandard decoders skip."""
    return struct.pack("<II", magic, len(content)) + content


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the leading frame of an archive whose records are compressed with this dictionary."""
    return build_skippable_frame(
        DICTIONARY_MAGIC, zstandard.compress(dictionary.as_bytes())
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize an uncompressed WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join([VERSIONS[-1], *lines]).encode()
        + HEADER_TERMINATOR
        + block
        + HEADER_TERMINATOR
    )


def split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC or HTTP message into its first line, headers (by lowercase name) and body."""
    head, separator, body = message.partition(HEADER_TERMINATOR)
    if not separator:
        raise CorruptArchiveError("the headers do not end")
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    first_line, *lines = unfolded.split("\r\n")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise CorruptArchiveError("a header has no name")
    return (
        first_line,
        {name.strip().lower(): value.strip() for name, _, value in fields},
        body,
    )


def read_records(chunks: Iterable[bytes], max_record_bytes: int) -> Iterator[Record]:
    """Stream the records of an archive from chunks of any size, buffering one frame at a time.

    Corrupt data yields a record with `error` set, and reading continues. A frame that fails to
    decode may also have an incorrect length, so the reader then scans for the next magic number.
    """
    buffer = _ArchiveBuffer(chunks)
    decompressor = zstandard.ZstdDecompressor()
    while buffer.has(1):
        offset = buffer.offset
        try:
            magic, length = _measure_frame(buffer, max_record_bytes)
            frame = buffer.peek(0, length)
            if magic == DICTIONARY_MAGIC:
                decompressor = _create_decompressor(frame[8:], max_record_bytes)
            content = (
                _decompress_frame(decompressor, frame, max_record_bytes)
                if magic == FRAME_MAGIC
                else None
            )
            buffer.drop(length)
            if content is not None:
                yield Record(offset, length, *_parse_record(content))
        except (CorruptArchiveError, zstandard.ZstdError) as exc:
            if buffer.offset == offset:
                buffer.drop_to_next_frame()
            yield Record(offset, buffer.offset - offset, error=str(exc))


class _ArchiveBuffer:
    """A read buffer over an archive, positioned at `offset`. Chunks are fetched lazily."""

    def __init__(self, chunks: Iterable[bytes]):
        self.offset = 0
        self._pieces = iter(chunks)
        self._held = bytearray()

    def has(self, size: int) -> bool:
        while (
            len(self._held) < size and (chunk := next(self._pieces, None)) is not None
        ):
            self._held += chunk
        return len(self._held) >= size

    def peek(self, start: int, size: int) -> bytearray:
        if not self.has(start + size):
            raise CorruptArchiveError("the archive is cut short")
        return self._held[start : start + size]

    def number(self, start: int, size: int) -> int:
        return int.from_bytes(self.peek(start, size), "little")

    def drop(self, size: int) -> None:
        del self._held[:size]
        self.offset += size

    def drop_to_next_frame(self) -> None:
        self.drop(1)
        while self.has(len(FRAME_MAGIC_BYTES)):
            if (magic_index := self._held.find(FRAME_MAGIC_BYTES)) >= 0:
                self.drop(magic_index)
                return
            self.drop(len(self._held) - len(FRAME_MAGIC_BYTES) + 1)
        self.drop(len(self._held))


def _measure_frame(buffer: _ArchiveBuffer, max_bytes: int) -> tuple[int, int]:
    """Return the magic number and length of the next frame by walking its block headers."""
    magic = buffer.number(0, 4)
    if magic in SKIPPABLE_MAGICS:
        length = 8 + buffer.number(4, 4)
    elif magic == FRAME_MAGIC:
        length = zstandard.frame_header_size(buffer.peek(0, 5))
        is_last_block = False
        has_checksum = zstandard.get_frame_parameters(
            buffer.peek(0, length)
        ).has_checksum
        while not is_last_block and length <= max_bytes:
            header = buffer.number(length, 3)
            is_last_block = header & 1
            is_rle_block = header >> 1 & 3 == 1
            length += 3 + (1 if is_rle_block else header >> 3)
        length += 4 * has_checksum
    else:
        raise CorruptArchiveError("no Zstandard frame starts here")
    if length > max_bytes:
        raise CorruptArchiveError(f"a frame takes more than {max_bytes} bytes")
    return magic, length


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytearray, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise CorruptArchiveError(f"a frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _create_decompressor(
    content: bytearray, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if content.startswith(FRAME_MAGIC_BYTES):
        content = _decompress_frame(zstandard.ZstdDecompressor(), content, max_bytes)
    dictionary = zstandard.ZstdCompressionDict(
        bytes(content), zstandard.DICT_TYPE_FULLDICT
    )
    return zstandard.ZstdDecompressor(dict_data=dictionary)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    version, headers, body = split_message(record)
    if version not in VERSIONS:
        raise CorruptArchiveError("the record does not start with a WARC version")
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")
    if not body.endswith(HEADER_TERMINATOR):
        raise CorruptArchiveError("the record does not end with a blank line")
    block = body[: -len(HEADER_TERMINATOR)]
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptArchiveError(
            f"Content-Length is not the block's {len(block)} bytes"
        )
    return headers, block
