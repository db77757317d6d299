"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pumpcast.tables import Table

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


class Stop(Exception):
    """Raised by a test to interrupt a job at a chosen point."""


def day(text: str) -> date:
    return date.fromisoformat(text)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the given table's schema. Omitted columns default to null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def create_df(spark, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_table(data_dir: str, table: Table, rows: list[dict]) -> None:
    pq.write_table(create_arrow_table(table, rows), f"{data_dir}/{table.name}.parquet")


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def list_files_by_partition(root: str, table: Table) -> dict[str, set[str]]:
    """Return a table's Parquet file paths by month partition. A rewrite changes the file names."""
    partitions = Path(root, f"{table.name}.parquet").glob("*=*")
    return {
        partition.name: set(map(str, partition.rglob("*.parquet")))
        for partition in partitions
    }


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_row_sort_key)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query with each Parquet table in the directory registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, including duplicates. Doubles have a 1e-9 tolerance."""
    actual, expected = (
        collect_dicts(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: name in float_columns)

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: _row_sort_key([row[name] for name in columns])
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            within_tolerance = {
                name: expected_row[name]
                for name in float_columns
                if _is_close(actual_row[name], expected_row[name])
            }
            assert {**actual_row, **within_tolerance} == expected_row


def _is_close(left, right) -> bool:
    return None not in (left, right) and math.isclose(left, right, abs_tol=1e-9)


def _row_sort_key(values) -> tuple:
    return tuple(_value_sort_key(value) for value in values)


def _value_sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list):
        return (1, _row_sort_key(value))
    return (1, float(f"{value:.7f}") if isinstance(value, float) else value)
