"""Default run parameters.

Jobs never read the system clock, so reruns are deterministic. Schedulers pass the run day; the
CLI passes today's UTC date.
"""

from datetime import date, datetime, time, timezone

# Run day used when the caller does not specify one.
DEFAULT_RUN_DAY = date(2024, 3, 4)

# Number of days before the run day that every weather load re-fetches to pick up revised values.
DAYS_BACK = 30

# How far back a price feed without a bookmark looks for workbooks.
LOOKBACK_WEEKS = 12

# Base URL for resolving relative links on a listing page.
SITE_ORIGIN = "https://precos.example"


def scheduled_time(run_day: date) -> datetime:
    """Return the scheduled time of a day's run, which is the default timestamp for its rows."""
    return datetime.combine(run_day, time(23), timezone.utc)
