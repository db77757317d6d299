"""Projections that evaluate expensive columns only once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that downstream filters can reference without recomputing them.

    After a plain `withColumns`, predicate pushdown inlines an expression into every filter that
    uses it. A single-row generator blocks this, while filters on other columns still push down.
    """
    value_struct = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(value_struct)))
