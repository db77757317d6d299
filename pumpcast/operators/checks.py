"""Data quality checks. Each returns the violating rows, so an empty result means it passed."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.errors import RejectedInput, RunRefused
from pumpcast.functions.conditions import any_of, all_not_null
from pumpcast.operators.joins import union_all


class Check(NamedTuple):
    """A named check on a model. Rows of `suspects` matching `fail` (default: all) violate it."""

    model: str
    check_name: str
    column_name: str
    suspects: DataFrame
    fail: Column | bool = True

    @property
    def violations(self) -> DataFrame:
        """The rows that violate the check."""
        return self.suspects.filter(F.lit(self.fail))


def find_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows in which any of the given columns is null."""
    return df.filter(~all_not_null(*columns))


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys with their `row_count`. Keys containing a null are ignored."""
    counts = (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")


def find_orphan_rows(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is null or not in the dimension. Aggregate large fact tables first."""
    return fact.join(dimension.select(key).distinct(), key, "left_anti")


def find_min_orphan_key(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the smallest orphan key, if any. One proves a referential integrity violation."""
    return (
        find_orphan_rows(fact.select(key).distinct(), dimension, key)
        .orderBy(key)
        .limit(1)
    )


def find_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per violated `rule`. A rule is violated when its condition is true."""
    violated_rules = F.array_compact(
        F.array(*[F.when(condition, rule) for rule, condition in rules.items()])
    )
    return df.filter(any_of(rules.values())).withColumn(
        "rule", F.explode(violated_rules)
    )


def build_check_report(checks: Iterable[Check]) -> DataFrame:
    """Return one row per check, with its number of `failures` and whether it `passed`.

    Checks that share a `suspects` DataFrame are evaluated in a single pass.
    """
    aggs_by_df = defaultdict(list)
    for check in checks:
        aggs_by_df[check.suspects].append(
            F.struct(
                F.lit(check.model).alias("model"),
                F.lit(check.check_name).alias("check_name"),
                F.lit(check.column_name).alias("column_name"),
                F.count_if(F.lit(check.fail)).alias("failures"),
            )
        )
    results = union_all(
        df.agg(F.array(*aggs).alias("checks")) for df, aggs in aggs_by_df.items()
    )
    return results.select(F.inline("checks")).withColumn(
        "passed", F.col("failures") == 0
    )


def require_non_empty(df: DataFrame, error_message: str) -> None:
    """Raise `RunRefused` if the DataFrame is empty."""
    if df.isEmpty():
        raise RunRefused(error_message)


def require_empty(df: DataFrame, error_message: str) -> None:
    """Raise `RejectedInput` with an example row if the DataFrame is not empty."""
    example = df.first()
    if example is not None:
        raise RejectedInput(f"{error_message}, for example {example.asDict()}")
