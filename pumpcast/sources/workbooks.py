"""Read XLSX workbooks into DataFrames from a binary column or a folder of files."""

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pumpcast.functions.cells import to_dense_cells
from pumpcast.sources import xlsx

# Sheets are emitted in blocks of about this many cells, so a task never buffers a whole sheet.
CELLS_PER_BLOCK = 20_000

# Rows are sparse maps of column index to value, so blank cells take no space.
ROW_TYPE = pa.struct(
    [("row_idx", pa.int32()), ("cells", pa.map_(pa.int32(), pa.string()))]
)
BLOCK_SCHEMA = pa.schema(
    [
        ("sheet_idx", pa.int32()),
        ("sheet_name", pa.string()),
        ("rows", pa.list_(ROW_TYPE)),
        ("header", ROW_TYPE),
        ("read_error", pa.string()),
    ]
)

HeaderPredicate = Callable[[Iterable[str]], bool]

# Pickle the decoder by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each XLSX file under a folder as a successful download, for use by any price job."""
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.[xX][lL][sS][xX]", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "xxhash64(path) AS file_id",
        "modificationTime AS fetched_at",
        "path AS url",
        "200 AS status",
        "content",
    )


def read_sheet_blocks(
    files_df: DataFrame, is_header: HeaderPredicate | None = None
) -> DataFrame:
    """Decode each file's `content` into blocks of sheet rows, passing other columns through.

    A block has `sheet_idx`, `sheet_name` and `rows`, an array of `(row_idx, cells)`. Its `header`
    is the first row seen so far in the sheet that satisfies `is_header`, so the block can be parsed
    without a shuffle. A corrupt file ends with a block that has `read_error`, plus `sheet_idx` if
    the error is in a sheet. Every file also emits one all-null block, so no file is dropped.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _decode_batch(batch, is_header)

    schema = StructType(
        [*files_df.drop("content").schema, *from_arrow_schema(BLOCK_SCHEMA)]
    )
    return _repartition_for_decoding(files_df).mapInArrow(decode_batches, schema)


def explode_sheet_rows(blocks_df: DataFrame) -> DataFrame:
    """Return one row per sheet row, with `row_idx` and `cells` from column A to the last value."""
    rows_df = blocks_df.select("*", F.inline("rows")).drop(
        "rows", "header", "read_error"
    )
    return rows_df.withColumn("cells", to_dense_cells(F.col("cells")))


def _repartition_for_decoding(files_df: DataFrame) -> DataFrame:
    """Repartition to use every core if input files are few. Decoding far outweighs the shuffle."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    # Count in the JVM, since `inputFiles` would copy a large table's paths to Python one by one.
    return (
        files_df.repartition(parallelism)
        if len(files_df._jdf.inputFiles()) < parallelism
        else files_df
    )


def _decode_batch(
    batch: pa.RecordBatch, is_header: HeaderPredicate | None
) -> Iterator[pa.RecordBatch]:
    passthrough = batch.drop_columns(["content"])
    file_indices, blocks, pending_cells = [], [], 0

    def flush() -> pa.RecordBatch:
        columns = (
            passthrough.take(file_indices).columns
            + pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA).columns
        )
        return pa.record_batch(
            columns, names=passthrough.schema.names + BLOCK_SCHEMA.names
        )

    for file_idx, content in enumerate(batch["content"]):
        for block in _decode_file(content.as_py(), is_header):
            file_indices.append(file_idx)
            blocks.append(block)
            pending_cells += block.get("cell_count", 1)
            if pending_cells >= CELLS_PER_BLOCK:
                yield flush()
                file_indices, blocks, pending_cells = [], [], 0
    if blocks:
        yield flush()


def _decode_file(
    content: bytes | None, is_header: HeaderPredicate | None
) -> Iterator[dict]:
    yield {}
    if not content:
        yield {"read_error": "no content"}
        return
    sheet_fields = {}
    try:
        for sheet_idx, (name, rows) in enumerate(xlsx.read_sheets(content)):
            sheet_fields = {"sheet_idx": sheet_idx, "sheet_name": name}
            yield from (
                sheet_fields | block for block in _split_into_blocks(rows, is_header)
            )
    except MemoryError:
        raise
    except Exception as exc:
        # A corrupt file can raise almost any exception from the zip, compression and XML layers.
        yield sheet_fields | {"read_error": f"{type(exc).__name__}: {exc}"}


def _split_into_blocks(
    rows: Iterator[xlsx.Row], is_header: HeaderPredicate | None
) -> Iterator[dict]:
    header, buffered_rows, cell_count = None, [], 0
    for row in rows:
        if is_header and header is None and is_header(value for _, value in row[1]):
            header = row
        buffered_rows.append(row)
        cell_count += len(row[1])
        if cell_count >= CELLS_PER_BLOCK:
            yield {"rows": buffered_rows, "header": header, "cell_count": cell_count}
            buffered_rows, cell_count = [], 0
    if buffered_rows:
        yield {"rows": buffered_rows, "header": header, "cell_count": cell_count}
