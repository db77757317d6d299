"""Lossless CSV I/O: an empty string is written as `""` and a null as an unquoted empty field."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pumpcast.tables import Table

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as CSV files with headers."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a directory of CSV files. A malformed record or mismatched header fails the query."""
    reader = spark.read.schema(table.ddl).options(
        **CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        # By default `""` is also read as null. A null marker that never occurs disables that.
        nullValue=uuid4().hex,
    )
    return reader.csv(path)
