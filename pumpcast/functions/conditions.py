"""Helpers for combining boolean conditions and mapping them to labels."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return all_of(F.isnotnull(name) for name in columns)


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or `default` if none matches."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
