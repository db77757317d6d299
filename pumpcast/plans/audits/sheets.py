"""Audit archived sheets for rows dropped by the price parser and for layout drift."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import any_of, first_matching_label, all_not_null
from pumpcast.functions.links import parse_filename_week_end
from pumpcast.functions.statuses import OK
from pumpcast.functions.text import normalize_text, row_text
from pumpcast.operators.joins import skew_join
from pumpcast.plans.prices.archive import (
    SHEET_KEY,
    find_headers_within_limits,
    get_location_town_labels,
    read_price_records,
)
from pumpcast.plans.prices.limits import HEADER_LIMIT, NO_LIMITS, Limits
from pumpcast.plans.prices.sheets import TOWN_KEY, with_layout
from pumpcast.settings import DEFAULT_RUN_DAY
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse, read_table
from pumpcast.tables import ARCHIVE_SHEET_ROWS, LOCATIONS, Table

KEPT = "kept"
INVALID_VALUE_REASONS = ("bad_date", "bad_price")

UNPARSED_ROWS = Table(
    "quarantine_sheet_rows",
    {
        "url": "string",
        "sheet_idx": "int",
        "row_idx": "int",
        "cells": "array<string>",
        "reason": "string",
    },
)


def _drop_conditions() -> dict[str, Column]:
    return {
        "no_place": any_of(F.coalesce(name, F.lit("")) == "" for name in TOWN_KEY),
        "other_product": F.isnull("product"),
        "bad_date": F.isnull("date"),
        "bad_price": F.isnull("price"),
    }


def audit_row_outcomes(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Count each sheet's records by outcome, and quarantine those with an invalid date or price."""
    drop_conditions = _drop_conditions()
    has_invalid_value = F.col("reason").isin(*INVALID_VALUE_REASONS)
    outcomes = Scratch(warehouse.spark).save(
        records.withColumn("reason", first_matching_label(drop_conditions, KEPT))
        .withColumn("cells", F.when(has_invalid_value, F.col("cells")))
        .select(*UNPARSED_ROWS.columns)
    )
    warehouse.replace(UNPARSED_ROWS, outcomes.filter(has_invalid_value))
    counts = [
        F.count_if(F.col("reason") == outcome).alias(outcome)
        for outcome in (*drop_conditions, KEPT)
    ]
    return outcomes.groupBy(*SHEET_KEY).agg(F.count("*").alias("data_rows"), *counts)


def find_unmatched_towns(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Return town labels that have prices but no matching location, each with a `suggested_key`.

    A location is suggested if its name differs only in case, accents or spacing.
    """
    normalized_name = F.struct(
        *[normalize_text(F.col(name)).alias(name) for name in TOWN_KEY]
    )
    suggestions = (
        locations.filter(all_not_null("location_key", "state", "city"))
        .withColumnRenamed("city", "municipality")
        .withColumn("plain_name", normalized_name)
        .groupBy("plain_name")
        .agg(F.min("location_key").alias("suggested_key"))
    )
    unmatched = (
        records.filter(all_not_null(*TOWN_KEY, "price"))
        .groupBy(*TOWN_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("url").alias("workbook_count"),
        )
        .join(
            get_location_town_labels(locations).select(*TOWN_KEY).distinct(),
            list(TOWN_KEY),
            "left_anti",
        )
        .withColumn("plain_name", normalized_name)
    )
    return skew_join(unmatched, suggestions, ["plain_name"], "left").drop("plain_name")


def summarize_layout_usage(
    sheet_rows: DataFrame, limits: Limits = NO_LIMITS
) -> DataFrame:
    """Return sheet, usable sheet and workbook counts and the week range per normalized header."""
    sheets = with_layout(find_headers_within_limits(sheet_rows, limits)).select(
        "url",
        "verdict",
        row_text(F.col("header.cells")).alias("layout"),
        parse_filename_week_end(F.col("url")).alias("week"),
    )
    return sheets.groupBy("layout").agg(
        F.count("*").alias("sheet_count"),
        F.count_if(F.col("verdict") == OK).alias("usable_sheets"),
        F.count_distinct("url").alias("workbook_count"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )


def price_row_losses(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    limits: Limits = HEADER_LIMIT,
    target: str | None = None,
) -> DataFrame:
    """Count the rows that the price parser silently drops, by sheet and reason."""
    records = read_price_records(spark, data_dir, run_day, limits)
    return audit_row_outcomes(Warehouse(spark, target), records)


def unmatched_municipalities(
    spark: SparkSession, data_dir: str, *, limits: Limits = HEADER_LIMIT
) -> DataFrame:
    """Report towns whose archived prices match no location, with a suggested match."""
    records = read_price_records(spark, data_dir, DEFAULT_RUN_DAY, limits)
    return find_unmatched_towns(records, read_table(spark, data_dir, LOCATIONS))


def sheet_layout_drift(
    spark: SparkSession, data_dir: str, *, limits: Limits = HEADER_LIMIT
) -> DataFrame:
    """Report the publisher's header layouts, when each was used, and whether it can be parsed."""
    return summarize_layout_usage(
        read_table(spark, data_dir, ARCHIVE_SHEET_ROWS), limits
    )
