"""Parse downloaded workbooks into weekly mean prices and report why a file yielded none."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpcast.functions.cells import to_dense_cells
from pumpcast.functions.conditions import first_matching_label
from pumpcast.functions.headers import make_header_predicate
from pumpcast.functions.statuses import (
    OK,
    request_failure_conditions,
    request_succeeded,
)
from pumpcast.operators.observed import write_with_count
from pumpcast.plans.prices.limits import (
    DAILY_LIMITS,
    NO_LIMITS,
    Limits,
    exceeds_limit,
    find_excluded_sheets,
    record_exclusions,
    log_exclusions,
)
from pumpcast.plans.prices.sheets import (
    RIO_DE_JANEIRO,
    TOWN_KEY,
    Town,
    has_valid_price,
    with_layout,
    with_price_labels,
    with_parsed_fields,
)
from pumpcast.session import run_concurrently
from pumpcast.settings import DEFAULT_RUN_DAY
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse, read_table
from pumpcast.sources.workbooks import read_sheet_blocks, explode_sheet_rows
from pumpcast.tables import PRICE_FILES, PRICES, Table

log = logging.getLogger(__name__)

FILE_COLUMNS = ("file_id", "url", "fetched_at")
SHEET_POSITION_COLUMNS = ("sheet_idx", "header_row")
PRICE_GRAIN = (*TOWN_KEY, "date", "product")

UNREADABLE = "unreadable"

# In ascending priority. A file takes the highest-priority outcome among its rows: the furthest
# processing stage it reached, unless it is corrupt.
OUTCOMES = [
    "no_answer",
    "http_error",
    "no_header",
    "missing_column",
    "no_rows",
    OK,
    UNREADABLE,
]

SKIPPED_FILES = Table(
    "quarantine_price_files",
    {
        "file_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp",
        "outcome": "string",
    },
    is_log=True,
)

UNREADABLE_FILES = Table(
    "unreadable_price_files",
    {"file_id": "bigint", "url": "string", "read_error": "string"},
)


def compute_sheet_means(
    files: DataFrame, run_day: date, town: Town | None = None, day_first: bool = False
) -> DataFrame:
    """Decode each download once and aggregate every sheet into mean prices and failure outcomes.

    A sheet with prices yields one row per town, date and product, with `outcome` ok and the
    unweighted mean `price` across fuel grades. If `town` is None, all towns are included. Raw sheet
    rows are not shuffled: the task that decodes a file also pre-aggregates it.
    """
    records = with_parsed_fields(_read_rows_with_layout(files), run_day, day_first)
    classified = records.withColumn("outcome", _row_outcome(town))
    # Null the detail columns of rows without a price so they group into one per sheet and outcome.
    return (
        _nullify_unless_ok(classified, *PRICE_GRAIN, "price")
        .groupBy(*FILE_COLUMNS, "outcome", *SHEET_POSITION_COLUMNS, *PRICE_GRAIN)
        .agg(F.avg("price").alias("price"))
    )


def select_best_sheets(sheet_means: DataFrame, limits: Limits = NO_LIMITS) -> DataFrame:
    """Select each town's prices from the first sheet within the limits that has any, per file.

    Expects the output of `compute_sheet_means`. A file with no prices, or with a corrupt sheet
    within the limits, yields a single row with only its outcome.
    """
    header_exceeds_limit = exceeds_limit("header_row", limits.header_rows)
    candidates = sheet_means.filter(
        ~exceeds_limit("sheet_idx", limits.sheets)
    ).withColumn(
        "outcome", F.when(header_exceeds_limit, "no_header").otherwise(F.col("outcome"))
    )
    candidates = _nullify_unless_ok(
        candidates, *SHEET_POSITION_COLUMNS, *PRICE_GRAIN, "price"
    )

    priority = F.array_position(F.lit(OUTCOMES), F.col("outcome"))
    file_window = Window.partitionBy("file_id").orderBy(priority.desc())
    town_window = Window.partitionBy("file_id", *TOWN_KEY)
    is_first_sheet = F.col("sheet_idx") == F.min("sheet_idx").over(town_window)
    is_selected = F.when(
        F.first("outcome").over(file_window) == OK, is_first_sheet
    ).otherwise(F.row_number().over(file_window) == 1)
    return candidates.withColumn("kept", is_selected).filter("kept").drop("kept")


def parse_downloads(
    files: DataFrame,
    run_day: date,
    town: Town | None = None,
    limits: Limits = NO_LIMITS,
) -> DataFrame:
    """Return each download's mean prices from its best sheets, or the reason it has none."""
    return select_best_sheets(compute_sheet_means(files, run_day, town), limits)


def find_excluded_price_sheets(sheet_means: DataFrame, limits: Limits) -> DataFrame:
    """Return the sheets that contain prices but are excluded by the limits."""
    return find_excluded_sheets(sheet_means.filter(F.col("outcome") == OK), limits)


def _read_rows_with_layout(files: DataFrame) -> DataFrame:
    """Read valid sheets' rows with their layout. Other sheets and files yield a placeholder row."""
    content = F.when(request_succeeded(), F.col("content")).alias("content")
    blocks = read_sheet_blocks(
        files.select(*FILE_COLUMNS, "status", content), make_header_predicate()
    )
    header = F.col("header").withField("cells", to_dense_cells(F.col("header.cells")))
    sheets = with_layout(blocks.withColumn("header", header))
    usable_rows = F.when(F.col("verdict") == OK, F.col("rows"))
    return sheets.select("*", F.inline_outer(usable_rows))


def _row_outcome(town: Town | None) -> Column:
    is_price_row = (F.col("row_idx") > F.col("header_row")) & has_valid_price()
    outcomes = {
        OK: (is_price_row & town.matches()) if town else is_price_row,
        **request_failure_conditions(),
        UNREADABLE: F.isnotnull("read_error"),
        "no_rows": F.col("verdict") == OK,
    }
    return F.coalesce(first_matching_label(outcomes), "verdict")


def _nullify_unless_ok(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.when(F.col("outcome") == OK, F.col(name)) for name in columns}
    )


def select_parsed_prices(parsed: DataFrame) -> DataFrame:
    """Return the price rows of parsed downloads, with every bronze column except `location_key`."""
    prices = parsed.filter(F.col("outcome") == OK).drop("outcome")
    return with_price_labels(prices).withColumnRenamed("fetched_at", "ingested_at")


def select_skipped_files(parsed: DataFrame) -> DataFrame:
    """Return the parsed downloads that yielded no prices, with their outcome."""
    return parsed.filter(F.col("outcome") != OK).select(*SKIPPED_FILES.columns)


def parse_and_quarantine(
    warehouse: Warehouse, files: DataFrame, run_day: date, town: Town, limits: Limits
) -> DataFrame:
    """Parse downloads for one town, quarantine those without prices and record excluded sheets."""
    sheet_means = Scratch(warehouse.spark).save(
        compute_sheet_means(files, run_day, town)
    )
    run_id = str(run_day)
    parsed = select_best_sheets(sheet_means, limits)
    write_quarantine = partial(warehouse.record, SKIPPED_FILES, run=run_id)
    (_, skipped_count), _ = run_concurrently(
        warehouse.spark,
        lambda: write_with_count(write_quarantine, select_skipped_files(parsed)),
        lambda: record_exclusions(
            warehouse,
            f"{run_id}-workbooks",
            find_excluded_price_sheets(sheet_means, limits),
        ),
    )
    log.info("%d downloads have no price for %s", skipped_count, town.location_key)
    return parsed


def extract_workbook_rows(
    warehouse: Warehouse, files: DataFrame, limits: Limits = NO_LIMITS
) -> DataFrame:
    """Extract rows from downloads or `read_workbook_folder` output. Record and skip unreadable files."""
    contents = files.filter(request_succeeded()).select("file_id", "url", "content")
    blocks = Scratch(warehouse.spark).save(read_sheet_blocks(contents))
    included_blocks = blocks.filter(~exceeds_limit("sheet_idx", limits.sheets))
    excluded_sheets = find_excluded_sheets(
        blocks.withColumn("header_row", F.lit(None)), limits
    )
    write_unreadable = partial(warehouse.replace, UNREADABLE_FILES)
    (unreadable, unreadable_count), _ = run_concurrently(
        warehouse.spark,
        lambda: write_with_count(
            write_unreadable, included_blocks.filter(F.isnotnull("read_error"))
        ),
        lambda: log_exclusions(excluded_sheets, "sheets"),
    )
    log.info("%d downloads are not readable workbooks", unreadable_count)
    return explode_sheet_rows(
        included_blocks.join(unreadable.select("file_id"), "file_id", "left_anti")
    )


def read_workbook_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = DAILY_LIMITS,
    target: str | None = None,
) -> DataFrame:
    """Read every downloaded workbook as headerless text rows, with sheet and row indexes."""
    files = read_table(spark, data_dir, PRICE_FILES)
    return extract_workbook_rows(Warehouse(spark, target), files, limits).drop("url")


def parse_price_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    town: Town = RIO_DE_JANEIRO,
    run_day: date = DEFAULT_RUN_DAY,
    limits: Limits = DAILY_LIMITS,
    target: str | None = None,
) -> DataFrame:
    """Return one town's weekly mean gasoline and ethanol prices per download, as bronze rows."""
    files = read_table(spark, data_dir, PRICE_FILES)
    parsed = parse_and_quarantine(
        Warehouse(spark, target), files, run_day, town, limits
    )
    prices = select_parsed_prices(parsed).withColumn(
        "location_key", F.lit(town.location_key)
    )
    return prices.select("file_id", *PRICES.columns)


def triage_price_files(
    spark: SparkSession,
    data_dir: str,
    *,
    town: Town = RIO_DE_JANEIRO,
    run_day: date = DEFAULT_RUN_DAY,
    limits: Limits = DAILY_LIMITS,
    target: str | None = None,
) -> DataFrame:
    """Return each download's outcome, selected sheet and price count."""
    files = read_table(spark, data_dir, PRICE_FILES)
    parsed = parse_and_quarantine(
        Warehouse(spark, target), files, run_day, town, limits
    )
    return parsed.groupBy("file_id", "url", "outcome").agg(
        F.min("sheet_idx").alias("sheet_idx"), F.count("price").alias("row_count")
    )
