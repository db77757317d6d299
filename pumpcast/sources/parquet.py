"""Read declared tables from a directory that stores each one as `<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.tables import Table


def table_path(base_dir: str, table: Table) -> str:
    """Return a table's path under `base_dir`. It may be a single file or a directory of files."""
    return f"{base_dir}/{table.name}.parquet"


def scan_files(spark: SparkSession, base_dir: str, table: Table) -> DataFrame:
    """Read a table's files with its declared schema. A type mismatch fails the query."""
    return (
        spark.read.schema(table.ddl)
        .parquet(table_path(base_dir, table))
        .select(*table.columns)
    )


def create_literal_df(
    spark: SparkSession, table: Table, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Build a small or empty DataFrame from literal expressions, so no Python worker is needed."""
    rows_array = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    typed_rows = F.inline(rows_array.cast(f"array<struct<{table.ddl}>>"))
    return spark.range(1, numPartitions=1).select(typed_rows).limit(len(rows))
