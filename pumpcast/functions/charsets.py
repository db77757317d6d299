"""Decoding the bytes of an HTTP answer by the charset that its Content-Type declares."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHARSET_PATTERN = r"""(?i);\s*charset\s*=\s*["']?\s*([^\s;"']+)"""

# The historical HTTP default for text with no declared charset.
DEFAULT_CHARSET = "iso-8859-1"

# Number of responses converted to Python objects at a time, regardless of the Arrow batch size.
DECODE_BATCH_SIZE = 32


def decode_text(content: Column, content_type: Column) -> Column:
    """Decode a response body to text, ignoring any encoding declared in the body itself.

    Unknown charsets fall back to UTF-8. Each malformed byte sequence becomes one U+FFFD.
    UTF-8 and ISO-8859-1 are decoded in the JVM. Only bodies in other charsets are sent to a Python
    UDF, since Spark's built-in `decode` supports few charsets and fails on malformed bytes.
    """

    def transcode_to_utf8(data: bytes | None, charset: str) -> bytes | None:
        if data is None:
            return None
        try:
            return data.decode(charset, "replace").encode()
        except (LookupError, ValueError):
            return data.decode("utf-8", "replace").encode()

    def decode_batch(contents: pa.Array, charsets: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.string())]
        for start in range(0, len(contents), DECODE_BATCH_SIZE):
            chunks = [
                column.slice(start, DECODE_BATCH_SIZE)
                for column in (contents, charsets)
            ]
            texts.append(
                pa.array(
                    map(transcode_to_utf8, *[chunk.to_pylist() for chunk in chunks]),
                    pa.string(),
                )
            )
        return pa.concat_arrays(texts)

    declared_charset = F.regexp_extract(content_type, CHARSET_PATTERN, 1)
    charset = F.when(declared_charset != "", declared_charset).otherwise(
        DEFAULT_CHARSET
    )
    is_utf8, is_latin1 = (F.lower(charset) == name for name in ("utf-8", "iso-8859-1"))
    udf_content = F.when(~is_utf8 & ~is_latin1, content)
    return (
        F.when(is_utf8, F.make_valid_utf8(content.cast("string")))
        .when(is_latin1, F.decode(content, "ISO-8859-1"))
        .otherwise(F.arrow_udf(decode_batch, "string")(udf_content, charset))
    )
