"""Select the top-ranked rows per key.

Spark applies a rank filter in every map task before the shuffle, so even a hot key sends only each
partition's top rows to the reduce task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_COLUMN = "rank_no"


def order_desc_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return descending, nulls-last sort expressions for the columns."""
    return [F.desc_nulls_last(name) for name in columns]


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key in the given order, with a 1-based `rank_no`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(RANK_COLUMN, row_number).filter(F.col(RANK_COLUMN) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value."""
    return top_n_per_key(rows, keys, order, 1).drop(RANK_COLUMN)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest `recency_cols` per key, ranking nulls lowest."""
    return first_per_key(rows, keys, order_desc_nulls_last(recency_cols))


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the same result as `latest_per_key` when ranking by all non-key columns.

    This uses an aggregation, which Spark optimizes to a plain `distinct` if only the keys are read.
    """
    max_per_key = rows.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("best"))
    return max_per_key.select(*keys, "best.*").select(*rows.columns)


def min_rows_per_key(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return all rows tied for the minimum `column` value per key. Aggregate the input first."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(column))
    return (
        rows.withColumn(RANK_COLUMN, rank)
        .filter(F.col(RANK_COLUMN) == 1)
        .drop(RANK_COLUMN)
    )
