"""Strict parsers for typed values that arrive as text. Invalid input returns null.

Spark's casts are too lenient: they read `1d` as a number and `45297` as a year. Each parser
therefore validates the format with a regex and relies on the cast only to validate the value.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
YEAR_PATTERN = r"(?!0000)\d{4}"
ISO_DATE_PATTERN = rf"{YEAR_PATTERN}-\d\d-\d\d"
SLASH_DATE_PATTERN = rf"(\d\d?)/(\d\d?)/({YEAR_PATTERN})"
TIME_PATTERN = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
LOCAL_DATETIME_PATTERN = rf"{ISO_DATE_PATTERN}{TIME_PATTERN}(?:\.\d{{1,6}})?"
UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:[0-5]\d)"


def _full_match(text: Column, pattern: str) -> Column:
    return F.regexp_like(text, F.lit(rf"\A{pattern}\z"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional sign, point and exponent. A decimal comma is invalid."""
    number = text.try_cast("double")
    return F.when(
        _full_match(text, DECIMAL_PATTERN) & (F.abs(number) < math.inf), number
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(_full_match(text, ISO_DATE_PATTERN), text.try_cast("date"))


def parse_sheet_date(text: Column, day_first: bool = False) -> Column:
    """Parse a spreadsheet date, trying yyyy-MM-dd with an optional time, M/d/yyyy, then d/M/yyyy.

    `day_first` swaps the last two formats, which affects ambiguous dates such as `06/01/2024`.
    """
    templates = ["$3-$2-$1", "$3-$1-$2"] if day_first else ["$3-$1-$2", "$3-$2-$1"]
    candidates = [
        F.regexp_replace(text, SLASH_DATE_PATTERN, template).try_cast("date")
        for template in templates
    ]
    iso_date = F.when(
        _full_match(text, f"{ISO_DATE_PATTERN}(?:{TIME_PATTERN})?"),
        text.try_cast("date"),
    )
    return iso_date.when(_full_match(text, SLASH_DATE_PATTERN), F.coalesce(*candidates))


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp with optional microseconds and offset. The offset defaults to UTC."""
    with_offset = F.when(
        _full_match(text, LOCAL_DATETIME_PATTERN), F.concat(text, F.lit("Z"))
    )
    return with_offset.when(
        _full_match(text, LOCAL_DATETIME_PATTERN + UTC_OFFSET_PATTERN), text
    ).try_cast("timestamp")
