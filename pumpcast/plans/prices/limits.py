"""Limits on what a price job loads, and reporting of what they exclude.

Without limits, a job processes every new link, sheet and workbook. The daily load keeps its
historical limits so that its results stay comparable with earlier runs.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.functions.conditions import first_matching_label
from pumpcast.operators.joins import union_all
from pumpcast.operators.observed import WriteFn, write_with_metrics
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import Table

log = logging.getLogger(__name__)

# One row per feed link or workbook sheet excluded from a run, with the limit it exceeded.
LIMIT_EXCLUSIONS = Table(
    "cut_by_limits",
    {"entity": "string", "url": "string", "sheet_idx": "int", "cut_by": "string"},
    is_log=True,
)

LINK_LIMIT = "link_limit"
SHEET_LIMIT = "sheet_limit"
HEADER_ROW_LIMIT = "header_limit"
FILE_LIMIT = "file_limit"


@dataclass(frozen=True)
class Limits:
    """Upper bounds on the input a job processes. None disables a limit.

    Attributes:
        links: Maximum links from the top of a page, counted before the cutoff filter.
        sheets: Maximum sheets per workbook, counted from the first tab.
        header_rows: Maximum rows from the top of a sheet to search for its header.
        files: Maximum workbooks that a feed loads in one run.
    """

    links: int | None = None
    sheets: int | None = None
    header_rows: int | None = None
    files: int | None = None

    def sheet_cut(self) -> Column:
        """Return the name of the limit exceeded by `sheet_idx` or `header_row`, or null."""
        return first_matching_label(
            {
                SHEET_LIMIT: exceeds_limit("sheet_idx", self.sheets),
                HEADER_ROW_LIMIT: exceeds_limit("header_row", self.header_rows),
            }
        )


NO_LIMITS = Limits()
DAILY_LIMITS = Limits(links=40, sheets=8, header_rows=120, files=1)

# For sheet-level reports: include every sheet, but apply the daily load's header row limit.
HEADER_LIMIT = Limits(header_rows=DAILY_LIMITS.header_rows)


def exceeds_limit(position: Column | str, limit: int | None) -> Column:
    """Check whether a zero-based position is outside the limit. False for a null position."""
    return F.lit(False) if limit is None else F.coalesce(position, F.lit(-1)) >= limit


def find_excluded_sheets(sheets: DataFrame, limits: Limits) -> DataFrame:
    """Return `url`, `sheet_idx` and `cut_by` for each sheet excluded by the limits."""
    classified = sheets.select("url", "sheet_idx", limits.sheet_cut().alias("cut_by"))
    return classified.filter("cut_by IS NOT NULL").distinct()


def log_exclusions(exclusions: DataFrame, item_label: str) -> None:
    """Log the number of rows excluded by each limit in `cut_by`."""
    _log_exclusion_counts(
        dict(
            exclusions.filter("cut_by IS NOT NULL").groupBy("cut_by").count().collect()
        ),
        item_label,
    )


def materialize_within_limits(
    df: DataFrame, exclusion_reason: Column, item_label: str
) -> DataFrame:
    """Materialize `df`, return rows with a null `exclusion_reason` and warn about the rest."""
    materialized = _write_and_log_exclusions(
        Scratch(df.sparkSession).save, df, exclusion_reason, item_label
    )
    return materialized.filter(F.isnull(exclusion_reason))


def record_exclusions(warehouse: Warehouse, run: str, *exclusions: DataFrame) -> None:
    """Record the links and sheets excluded by a run's limits, and log a warning if there are any."""
    df = union_all(exclusions)
    missing_columns = {
        name: dtype
        for name, dtype in LIMIT_EXCLUSIONS.columns.items()
        if name not in df.columns
    }
    df = df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing_columns.items()}
    )
    write = partial(warehouse.record, LIMIT_EXCLUSIONS, run=run)
    _write_and_log_exclusions(write, df, F.col("cut_by"), "links or sheets")


def _write_and_log_exclusions(
    write: WriteFn, df: DataFrame, exclusion_reason: Column, item_label: str
) -> DataFrame:
    limit_names = (LINK_LIMIT, SHEET_LIMIT, HEADER_ROW_LIMIT, FILE_LIMIT)
    metrics = {name: F.count_if(exclusion_reason == name) for name in limit_names}
    stored, counts = write_with_metrics(write, df, **metrics)
    _log_exclusion_counts(
        {name: count for name, count in counts.items() if count}, item_label
    )
    return stored


def _log_exclusion_counts(counts: dict[str, int], item_label: str) -> None:
    if counts:
        log.warning(
            "limits leave out %d %s: %s", sum(counts.values()), item_label, counts
        )
