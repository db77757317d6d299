"""Column functions that apply NumPy kernels to text in bounded-size chunks."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pumpcast.llm.support.arrays import slice_by_budget

# Bytes of text per kernel call. A kernel's arrays use roughly 50 times as much memory.
CHUNK_BYTES = 1 << 19


def text_or_empty(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about `chunk_bytes`. A single text is never split."""
    return (
        texts[chunk]
        for chunk in slice_by_budget(pc.binary_length(texts).to_numpy(), chunk_bytes)
    )


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` to a text column as an Arrow UDF. It never receives nulls or empty batches."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([], return_type), *map(kernel, iter_chunks(texts, chunk_bytes))]
        )

    return F.arrow_udf(apply_kernel, from_arrow_type(return_type))(text_or_empty(text))
