"""Rebuild price history from the archive, which stores historical workbooks as rows of cells."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_not_null
from pumpcast.functions.headers import (
    COLUMN_RULES,
    has_header_words,
    is_header_like,
    is_header_candidate,
)
from pumpcast.functions.statuses import OK
from pumpcast.functions.text import clean_label, row_text
from pumpcast.operators.joins import salted_join
from pumpcast.operators.observed import write_with_count
from pumpcast.operators.ranking import min_rows_per_key
from pumpcast.plans.prices.limits import (
    DAILY_LIMITS,
    HEADER_LIMIT,
    NO_LIMITS,
    Limits,
    exceeds_limit,
    materialize_within_limits,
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
from pumpcast.settings import DEFAULT_RUN_DAY
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse, read_table
from pumpcast.tables import ARCHIVE_SHEET_ROWS, LOCATIONS, Table

log = logging.getLogger(__name__)

SHEET_KEY = ["url", "sheet_idx"]

WORKBOOKS_WITHOUT_PRICES = Table("archive_workbooks_without_prices", {"url": "string"})


def find_headers(sheet_rows_df: DataFrame) -> DataFrame:
    """Return each sheet's first header-like row as `header`, omitting sheets that have none."""
    candidates_df = sheet_rows_df.filter(is_header_like(F.col("cells")))
    return candidates_df.groupBy(*SHEET_KEY).agg(
        F.min(F.struct("row_idx", "cells")).alias("header")
    )


def find_headers_within_limits(sheet_rows_df: DataFrame, limits: Limits) -> DataFrame:
    """Return the `find_headers` results within `limits`, warning with the number excluded."""
    headers_df = find_headers(sheet_rows_df).withColumn(
        "header_row", F.col("header.row_idx")
    )
    return materialize_within_limits(headers_df, limits.sheet_cut(), "headers").drop(
        "header_row"
    )


def detect_sheet_layouts(
    sheet_rows_df: DataFrame, limits: Limits = NO_LIMITS
) -> DataFrame:
    """Return one row per sheet with its layout.

    Only the first header-like row is considered, even if it is missing a column.
    """
    sheets_df = (
        sheet_rows_df.filter(~exceeds_limit("sheet_idx", limits.sheets))
        .select(*SHEET_KEY)
        .distinct()
    )
    return with_layout(
        sheets_df.join(
            find_headers_within_limits(sheet_rows_df, limits), SHEET_KEY, "left"
        )
    )


def normalize_sheet_rows(sheet_rows_df: DataFrame) -> DataFrame:
    """Convert each row to normalized text and flag whether it looks like a header.

    Spark cannot push predicates past the Unicode normalization. To read only some sheets, filter
    before calling this.
    """
    text_df = sheet_rows_df.select(
        *ARCHIVE_SHEET_ROWS.keys, row_text(F.col("cells")).alias("row_text")
    )
    return text_df.withColumn("header_like", has_header_words(F.col("row_text")))


def price_records(
    sheet_rows_df: DataFrame, run_day: date | None, limits: Limits = NO_LIMITS
) -> DataFrame:
    """Parse every row below a usable sheet's header into a typed record, even if it has no price.

    The layouts are materialized before being joined back. If they are small enough to broadcast,
    the cells are not shuffled. Otherwise, salting splits very long sheets across tasks. Logs a
    warning with the number of usable sheets excluded by `limits`.
    """
    usable_sheets_df = with_layout(find_headers(sheet_rows_df)).filter(
        F.col("verdict") == OK
    )
    layouts_df = usable_sheets_df.select(*SHEET_KEY, "header_row", *COLUMN_RULES)
    joined_df = salted_join(
        sheet_rows_df,
        materialize_within_limits(layouts_df, limits.sheet_cut(), "sheets"),
        SHEET_KEY,
    )
    return with_parsed_fields(joined_df.filter("row_idx > header_row"), run_day)


def read_price_records(
    spark: SparkSession, data_dir: str, run_day: date | None, limits: Limits
) -> DataFrame:
    """Read the archive under `data_dir` and parse it into price records."""
    return price_records(
        read_table(spark, data_dir, ARCHIVE_SHEET_ROWS), run_day, limits
    )


def filter_rows_for_town(sheet_rows_df: DataFrame, town: Town) -> DataFrame:
    """Keep the rows that mention the town or are header candidates."""
    mentions_town = F.upper(F.concat_ws("|", "cells")).contains(town.municipality)
    return sheet_rows_df.filter(
        mentions_town | is_header_candidate(F.col("cells"))
    ).drop("sheet_name")


def get_location_town_labels(locations_df: DataFrame) -> DataFrame:
    """Map each `location_key` to its distinct state and municipality labels in sheet format."""
    return (
        locations_df.filter(all_not_null("location_key", "state", "city"))
        .select(
            "location_key",
            clean_label(F.col("state")).alias("state"),
            clean_label(F.col("city")).alias("municipality"),
        )
        .distinct()
    )


def aggregate_price_totals(records_df: DataFrame) -> DataFrame:
    """Sum (`total`) and count (`rows`) the valid prices per sheet, town, date and product."""
    return (
        records_df.filter(has_valid_price())
        .groupBy(*SHEET_KEY, *TOWN_KEY, "date", "product")
        .agg(F.sum("price").alias("total"), F.count("*").alias("rows"))
    )


def compute_weekly_means(
    totals_df: DataFrame, location_columns: Sequence[str]
) -> DataFrame:
    """Compute the mean price per workbook, date, location and product.

    Uses only the first sheet in each workbook that has prices for the location.
    """
    return (
        min_rows_per_key(totals_df, ["url", *location_columns], "sheet_idx")
        .groupBy(*SHEET_KEY, "date", *location_columns, "product")
        .agg(
            (F.sum("total") / F.sum("rows")).alias("price"),
            F.sum("rows").alias("row_count"),
        )
    )


def get_town_price_history(records_df: DataFrame, town: Town) -> DataFrame:
    """Return one town's weekly mean prices from each workbook."""
    totals_df = aggregate_price_totals(records_df.filter(town.matches()))
    keyed_totals_df = totals_df.withColumn("location_key", F.lit(town.location_key))
    return compute_weekly_means(keyed_totals_df, ["location_key"])


def get_location_price_history(
    records_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Like `get_town_price_history` for all locations, pre-aggregating records before the join."""
    totals_df = Scratch(records_df.sparkSession).save(
        aggregate_price_totals(records_df)
    )
    return compute_weekly_means(
        salted_join(totals_df, get_location_town_labels(locations_df), TOWN_KEY),
        ["location_key"],
    )


def normalize_sheet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `normalize_sheet_rows` to the entire archive."""
    return normalize_sheet_rows(read_table(spark, data_dir, ARCHIVE_SHEET_ROWS))


def resolve_sheet_columns(
    spark: SparkSession, data_dir: str, *, limits: Limits = HEADER_LIMIT
) -> DataFrame:
    """Return each archived sheet's header row, column positions and whether it is usable."""
    layouts_df = detect_sheet_layouts(
        read_table(spark, data_dir, ARCHIVE_SHEET_ROWS), limits
    )
    return layouts_df.select(*SHEET_KEY, "header_row", *COLUMN_RULES, "verdict")


def extract_price_records(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    limits: Limits = HEADER_LIMIT,
) -> DataFrame:
    """Return the rows of all usable archived sheets as a single typed DataFrame."""
    records_df = read_price_records(spark, data_dir, run_day, limits)
    return records_df.select(
        *ARCHIVE_SHEET_ROWS.keys, *TOWN_KEY, "product_label", "date", "price"
    )


def archive_weekly_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    town: Town = RIO_DE_JANEIRO,
    run_day: date = DEFAULT_RUN_DAY,
    limits: Limits = DAILY_LIMITS,
    target: str | None = None,
) -> DataFrame:
    """Return one town's weekly price history and store the URLs of workbooks with no price for it.

    The archive's cells are scanned once, and other towns' rows are filtered out before any shuffle.
    """
    archive_df = read_table(spark, data_dir, ARCHIVE_SHEET_ROWS)
    with Scratch(spark) as temp_scratch:
        records_df = price_records(
            temp_scratch.save(filter_rows_for_town(archive_df, town)), run_day, limits
        )
        history_df = Scratch(spark).save(get_town_price_history(records_df, town))
    unmatched_urls_df = (
        archive_df.select("url")
        .distinct()
        .join(history_df.select("url"), "url", "left_anti")
    )
    write_fn = partial(Warehouse(spark, target).replace, WORKBOOKS_WITHOUT_PRICES)
    _, unmatched_count = write_with_count(write_fn, unmatched_urls_df)
    log.info(
        "%d archived workbooks have no price for %s", unmatched_count, town.location_key
    )
    return with_price_labels(history_df)


def weekly_prices_all_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    limits: Limits = DAILY_LIMITS,
) -> DataFrame:
    """Return the archived weekly price history for every location in the locations table."""
    records_df = read_price_records(spark, data_dir, run_day, limits)
    history_df = get_location_price_history(
        records_df, read_table(spark, data_dir, LOCATIONS)
    )
    return history_df.select(
        "url", "location_key", "date", "product", "price", "row_count"
    )
