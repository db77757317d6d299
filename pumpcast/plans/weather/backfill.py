"""Backfill gaps in weather history that precede the daily load's trailing window."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_not_null
from pumpcast.functions.dates import utc_day
from pumpcast.operators.ranking import latest_per_key
from pumpcast.plans.audits.weather import find_coverage_gaps
from pumpcast.plans.star.models import publish_silver
from pumpcast.plans.upserts import insert_missing
from pumpcast.plans.weather.requests import (
    ENDPOINT,
    fetch_requests,
    get_geocoded_keys,
    deduplicate_geocoded_locations,
    build_requests,
)
from pumpcast.plans.weather.responses import explode_daily_rows, validate_responses
from pumpcast.settings import DAYS_BACK, DEFAULT_RUN_DAY
from pumpcast.sources.http import Transport, fetch_urls
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse, read_table
from pumpcast.tables import LOCATIONS, WEATHER, WEATHER_RESPONSES, Table

# Two gaps are merged into one request if at most this many stored days separate them.
MAX_BRIDGED_DAYS = 7

# Backfill responses use a separate log so the daily load never mistakes them for its own.
BACKFILL_RESPONSES = Table(
    "weather_backfill_responses",
    WEATHER_RESPONSES.columns,
    WEATHER_RESPONSES.keys,
    is_log=True,
)


def plan_backfill(
    bronze_df: DataFrame,
    locations_df: DataFrame,
    window_start: date,
    max_bridged_days: int = MAX_BRIDGED_DAYS,
) -> DataFrame:
    """Build requests for all missing days before `window_start`, one per cluster of nearby gaps."""
    gap_window = Window.partitionBy("location_key").orderBy("gap_start")
    days_between_gaps = F.datediff("gap_start", F.lag("gap_end").over(gap_window)) - 1
    date_ranges_df = (
        find_coverage_gaps(bronze_df, window_start)
        .filter("needs_backfill")
        .withColumn("is_apart", days_between_gaps > max_bridged_days)
        .withColumn("cluster", F.count_if("is_apart").over(gap_window))
        .groupBy("location_key", "cluster")
        .agg(F.min("gap_start").alias("first_day"), F.max("gap_end").alias("last_day"))
        .join(deduplicate_geocoded_locations(locations_df), "location_key")
    )
    last_day = F.least("last_day", F.lit(window_start - timedelta(1)))
    return build_requests(date_ranges_df, F.col("first_day"), last_day)


def extract_observed_days(
    validated_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Return one row per geocoded key and date, taken from the latest response that covers it.

    Dates after a response's fetch date are forecasts and are excluded.
    """
    observed_df = explode_daily_rows(validated_df).filter(
        F.col("date") <= utc_day("ingested_at")
    )
    latest_df = latest_per_key(
        observed_df, WEATHER.keys, ["ingested_at", "response_id"]
    )
    return latest_df.join(get_geocoded_keys(locations_df), "location_key").select(
        *observed_df.columns
    )


def restore_from_responses(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Insert the days missing from bronze using the given responses, and return the new rows."""
    with Scratch(warehouse.spark) as scratch:
        validated_df = validate_responses(
            responses_df.filter(all_not_null("location_key"))
        ).drop("body")
        observed_df = extract_observed_days(
            scratch.save(validated_df), warehouse.read(LOCATIONS)
        )
        inserted_df = insert_missing(warehouse, WEATHER, observed_df)
    publish_silver(warehouse)
    return inserted_df


def backfill_weather(
    warehouse: Warehouse,
    run_time: datetime,
    days_back: int = DAYS_BACK,
    *,
    transport: Transport = fetch_urls,
    endpoint: str = ENDPOINT,
) -> DataFrame:
    """Fill the gaps in bronze from the weather API and return the inserted rows.

    If a request fails, its gap remains and the next run retries it.
    """
    window_start = run_time.astimezone(timezone.utc).date() - timedelta(days_back)
    requests_df = plan_backfill(
        warehouse.read(WEATHER), warehouse.read(LOCATIONS), window_start
    )
    landed_df = fetch_requests(
        warehouse, BACKFILL_RESPONSES, requests_df, run_time, transport, endpoint
    )
    return restore_from_responses(warehouse, landed_df)


def weather_backfill_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Plan the requests needed to fill gaps older than the daily load's trailing window."""
    bronze_df = read_table(spark, data_dir, WEATHER)
    locations_df = read_table(spark, data_dir, LOCATIONS)
    return plan_backfill(bronze_df, locations_df, run_day - timedelta(days_back))


def restore_missing_weather(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Insert the days missing from bronze using landed responses, and return the new rows."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    return restore_from_responses(warehouse, warehouse.read(WEATHER_RESPONSES))
