"""Audit price loads for missing weeks, bookmark drift, suspect prices and reissued workbooks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import first_matching_label, all_not_null
from pumpcast.functions.dates import DAYS_PER_WEEK, week_end
from pumpcast.functions.products import PRODUCT_KEYWORDS
from pumpcast.functions.statuses import request_succeeded
from pumpcast.operators.checks import find_rule_violations, find_duplicate_keys
from pumpcast.operators.joins import salted_join, salted_join
from pumpcast.operators.series import find_gaps
from pumpcast.plans.landing import filter_responses_by_id
from pumpcast.plans.prices.bookmarks import with_bookmark
from pumpcast.plans.prices.downloads import (
    select_best_sheets,
    select_parsed_prices,
    find_excluded_price_sheets,
    compute_sheet_means,
)
from pumpcast.plans.prices.limits import DAILY_LIMITS, Limits, log_exclusions
from pumpcast.plans.prices.sheets import PRICE_LABELS, RIO_DE_JANEIRO, Town
from pumpcast.plans.star.facts import build_price_facts
from pumpcast.plans.star.models import build_price_fact_table
from pumpcast.settings import DEFAULT_RUN_DAY
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import RUN_PARTITION_COLUMN, read_table, read_with_runs
from pumpcast.tables import INGESTION_STATE, PRICE_FEEDS, PRICE_FILES, PRICES

# Mean prices within this absolute tolerance are considered equal.
PRICE_TOLERANCE = 0.000001

# A week-over-week rise or fall by more than this factor is flagged as suspect.
JUMP_FACTOR = 1.15


def reconcile_bookmarks(
    feeds: DataFrame, state: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Compare each feed's bookmark with its latest loaded price date and assign a status."""
    latest_dates = (
        bronze.filter(F.col("source") == PRICE_LABELS["source"])
        .groupBy("location_key")
        .agg(F.max("date").alias("loaded_through"))
    )
    bookmark = F.col("last_loaded_date")
    loaded_through = F.col("loaded_through")
    status_conditions = {
        "never_loaded": F.isnull(bookmark) & F.isnull(loaded_through),
        "no_bookmark": F.isnull(bookmark),
        "no_data": F.isnull(loaded_through),
        "behind": bookmark < loaded_through,
        "ahead": bookmark > loaded_through,
    }
    return with_bookmark(
        salted_join(feeds, latest_dates, ["location_key"], "left"), state
    ).select(
        "entity",
        bookmark.alias("bookmark"),
        loaded_through,
        first_matching_label(status_conditions, "in_step").alias("status"),
    )


def find_missing_weeks(bronze: DataFrame) -> DataFrame:
    """Return the missing weeks within each price series, with the last priced week before each."""
    series_keys = ["location_key", "product"]
    non_null_prices = bronze.filter(all_not_null(*PRICES.keys, "price"))
    weeks = non_null_prices.select(*series_keys, week_end("date").alias("week"))
    return find_gaps(weeks, series_keys, "week", DAYS_PER_WEEK).select(
        *series_keys,
        F.expr("explode(sequence(gap_start, gap_end, INTERVAL 1 WEEK))").alias(
            "week_end"
        ),
        F.date_sub("gap_start", DAYS_PER_WEEK).alias("previous_week_end"),
    )


def find_suspect_prices(bronze: DataFrame) -> DataFrame:
    """Return one row per current price and violated `rule`, with the previous week's price."""
    ratio = F.col("price_ratio")
    rules = {
        "not_positive": F.col("price") <= 0,
        "unknown_product": ~F.col("product").isin(*PRODUCT_KEYWORDS),
        "not_week_end": F.col("date") != week_end("date"),
        "jump": (ratio > 0) & ~ratio.between(1 / JUMP_FACTOR, JUMP_FACTOR),
    }
    prices = build_price_fact_table(build_price_facts(bronze)).withColumnRenamed(
        "date_day", "date"
    )
    return find_rule_violations(prices, rules).select(
        *PRICES.keys, "rule", "price", "previous_price"
    )


def find_repeat_downloads(download_log: DataFrame) -> DataFrame:
    """Return the successful downloads of URLs that have several, without shuffling other payloads."""
    successful = download_log.filter(request_succeeded())
    repeat_ids = salted_join(
        successful.select("url", "file_id", RUN_PARTITION_COLUMN),
        find_duplicate_keys(successful, "url"),
        ["url"],
    )
    return filter_responses_by_id(successful, "file_id", repeat_ids)


def diff_reissued_prices(prices: DataFrame) -> DataFrame:
    """Return the price changes between each URL's first and last download that contain prices."""
    ingestion_order = F.struct("ingested_at", "file_id")
    first_and_last_files = (
        prices.groupBy("url")
        .agg(
            F.min_by("file_id", ingestion_order).alias("first_file_id"),
            F.max_by("file_id", ingestion_order).alias("last_file_id"),
        )
        .filter("first_file_id != last_file_id")
        .withColumn("file_id", F.explode(F.array("first_file_id", "last_file_id")))
    )
    price_pairs = (
        prices.drop("url")
        .join(first_and_last_files, "file_id")
        .groupBy("url", "date", "product", "first_file_id", "last_file_id")
        .agg(
            F.expr("max(price) FILTER (WHERE file_id = first_file_id)").alias(
                "old_price"
            ),
            F.expr("max(price) FILTER (WHERE file_id = last_file_id)").alias(
                "new_price"
            ),
        )
    )
    change_conditions = {
        "added": F.isnull("old_price"),
        "removed": F.isnull("new_price"),
        "revised": F.abs(F.col("new_price") - F.col("old_price")) > PRICE_TOLERANCE,
    }
    return price_pairs.withColumn(
        "change", first_matching_label(change_conditions)
    ).filter(all_not_null("change"))


def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookmarks that lag the data after an interrupted run, or are ahead and would skip weeks."""
    return reconcile_bookmarks(
        read_table(spark, data_dir, PRICE_FEEDS),
        read_table(spark, data_dir, INGESTION_STATE),
        read_table(spark, data_dir, PRICES),
    )


def missing_price_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps in each price series, which loading one workbook per run can cause."""
    return find_missing_weeks(read_table(spark, data_dir, PRICES))


def implausible_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices that look mistyped, misdated or read from the wrong column."""
    return find_suspect_prices(read_table(spark, data_dir, PRICES))


def find_reissued_workbook_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    town: Town = RIO_DE_JANEIRO,
    run_day: date = DEFAULT_RUN_DAY,
    limits: Limits = DAILY_LIMITS,
) -> DataFrame:
    """Report prices the publisher changed under the same URL, which incremental loads would miss."""
    repeat_downloads = find_repeat_downloads(
        read_with_runs(spark, data_dir, PRICE_FILES)
    )
    sheet_means = Scratch(spark).save(
        compute_sheet_means(repeat_downloads, run_day, town)
    )
    log_exclusions(find_excluded_price_sheets(sheet_means, limits), "sheets")
    return diff_reissued_prices(
        select_parsed_prices(select_best_sheets(sheet_means, limits))
    )
