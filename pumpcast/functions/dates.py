"""Date arithmetic that does not depend on the session time zone."""

import math
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
DAYS_PER_WEEK = 7
DAYS_PER_YEAR = 365.25


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(hours * SECONDS_PER_HOUR)


def within_utc_days(timestamp: Column, first_day: date, last_day: date) -> Column:
    """Check that a timestamp is in an inclusive UTC date range. Supports predicate pushdown."""
    start = datetime.combine(first_day, time(), timezone.utc)
    end = datetime.combine(last_day + timedelta(days=1), time(), timezone.utc)
    return (timestamp >= start) & (timestamp < end)


def year_month(day: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


def week_end(day: Column | str) -> Column:
    """Return the Saturday that ends a date's price week (Sunday to Saturday)."""
    return F.next_day(F.date_sub(day, 1), "Sat")


def year_angle(day: Column | str) -> Column:
    """Convert a date to radians with a period of one year, starting from zero on 1970-01-01."""
    return F.unix_date(day) * (2 * math.pi / DAYS_PER_YEAR)
