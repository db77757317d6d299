"""Cast DataFrames to a declared schema without silently turning invalid values into nulls."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.functions.parsing import parse_decimal, parse_instant, parse_iso_date

TEXT_PARSERS = {
    "date": parse_iso_date,
    "double": parse_decimal,
    "timestamp": parse_instant,
}


def _build_cast_expressions(
    df: DataFrame, columns: Mapping[str, str]
) -> dict[str, Column]:
    """Build a cast for each column not already of its declared type. Invalid values become null."""
    actual_types = dict(df.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        if actual_types[name] == "string" and data_type in TEXT_PARSERS:
            return TEXT_PARSERS[data_type](F.trim(name))
        return F.col(name).try_cast(data_type)

    return {
        name: cast_column(name, data_type)
        for name, data_type in columns.items()
        if actual_types[name] != data_type
    }


def cast_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the declared columns and cast them to their types. Invalid values fail the query."""

    def raise_if_invalid(name: str, value: Column) -> Column:
        error_message = F.concat(
            F.lit(f"{name} is not a valid {columns[name]}: "),
            F.col(name).cast("string"),
        )
        return F.coalesce(
            value, F.when(F.isnotnull(name), F.raise_error(error_message))
        )

    typed = {
        name: raise_if_invalid(name, value)
        for name, value in _build_cast_expressions(df, columns).items()
    }
    return df.select(
        *[typed[name].alias(name) if name in typed else name for name in columns]
    )


def try_cast_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cast the declared columns to their types, replacing invalid values with null.

    Adds `bad_columns`, a comma-separated list of the columns that failed, or null for a valid row.
    """
    casts = _build_cast_expressions(df, columns)
    typed = {name: F.col(f"typed_{name}") for name in casts}
    bad_columns = [
        F.when(F.isnotnull(name) & F.isnull(value), name)
        for name, value in typed.items()
    ]
    return df.withColumns(
        {f"typed_{name}": value for name, value in casts.items()}
    ).select(
        *[typed[name].alias(name) if name in typed else name for name in df.columns],
        F.nullif(F.concat_ws(",", *bad_columns), F.lit("")).alias("bad_columns"),
    )
