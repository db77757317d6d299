"""Predicates on the `status` column shared by all HTTP response tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
FIRST_ERROR_STATUS = 400


def request_succeeded() -> Column:
    """Check whether a response was received with a non-error HTTP status."""
    return F.col("status") < FIRST_ERROR_STATUS


def request_failure_conditions() -> dict[str, Column]:
    """Return the two request failure conditions, keyed by their reporting label."""
    return {
        "no_answer": F.isnull("status"),
        "http_error": F.col("status") >= FIRST_ERROR_STATUS,
    }
