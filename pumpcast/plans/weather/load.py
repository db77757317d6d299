"""The daily weather load.

Every run reloads a trailing window of days, so revised values from the API overwrite older ones
while history before the window is left unchanged.
"""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_not_null
from pumpcast.functions.dates import utc_day, within_utc_days
from pumpcast.operators.checks import require_empty
from pumpcast.operators.observed import write_with_count
from pumpcast.operators.ranking import latest_per_key
from pumpcast.plans.star.models import publish_silver
from pumpcast.plans.upserts import BatchSummary, upsert_batch, write_and_summarize
from pumpcast.plans.weather.requests import get_geocoded_keys, require_geocoded
from pumpcast.plans.weather.responses import (
    explode_daily_rows,
    validate_responses,
    filter_rejected_responses,
)
from pumpcast.session import run_concurrently
from pumpcast.settings import DAYS_BACK, DEFAULT_RUN_DAY
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import (
    LOCATIONS,
    WEATHER,
    WEATHER_RESPONSES,
    WEATHER_STAGING,
    Table,
)

log = logging.getLogger(__name__)

QUARANTINED_LOCATIONS = Table(
    "quarantine_weather_locations",
    {
        "run_day": "date",
        "location_key": "string",
        "response_id": "bigint",
        "reason": "string",
    },
    is_log=True,
)


def get_latest_responses_per_run(
    locations_df: DataFrame, responses_df: DataFrame, run_days: Collection[date]
) -> DataFrame:
    """Return the latest response per geocoded key and UTC `run_day`, or nulls if there is none."""
    run_day_col = F.explode(F.lit(sorted(set(run_days))))
    expected_df = get_geocoded_keys(locations_df).withColumn("run_day", run_day_col)
    fetched_df = responses_df.filter(
        all_not_null("location_key")
        & within_utc_days(F.col("fetched_at"), min(run_days), max(run_days))
    ).withColumn("run_day", utc_day("fetched_at"))
    join_keys = ["location_key", "run_day"]
    return expected_df.join(
        latest_per_key(fetched_df, join_keys, ["fetched_at", "response_id"]),
        join_keys,
        "left",
    )


def find_quarantined_locations(validated_df: DataFrame) -> DataFrame:
    """Return the locations with no valid response for a run, along with the reason."""
    reason = F.when(F.isnull("response_id"), "no_response").otherwise(F.col("verdict"))
    return filter_rejected_responses(validated_df).select(
        "run_day", "location_key", "response_id", reason.alias("reason")
    )


def filter_trailing_window(df: DataFrame, days_back: int) -> DataFrame:
    """Keep rows dated on their fetch date or up to `days_back` days before it."""
    return df.filter(F.datediff(utc_day("ingested_at"), "date").between(0, days_back))


def list_fetch_dates(responses_df: DataFrame) -> list[date]:
    """Return the distinct UTC fetch dates. Safe to collect, as there is at most one per day."""
    return responses_df.agg(F.collect_set(utc_day("fetched_at"))).first()[0]


def stage_weather(
    warehouse: Warehouse,
    run_days: Collection[date],
    days_back: int = DAYS_BACK,
    strict: bool = False,
) -> tuple[DataFrame, BatchSummary]:
    """Stage the landed responses of one or more run days, and return the batch and its summary.

    A location without a valid response is quarantined and keeps its existing rows. With `strict`
    it fails the run before anything is written. Multiple days are deduplicated into one batch,
    keeping the latest row per key, so a catch-up needs only one merge.

    Raises:
        RunRefused: No location has coordinates.
        RejectedInput: A location would be quarantined and `strict` is enabled.
    """
    locations_df = warehouse.read(LOCATIONS)
    require_geocoded(locations_df)
    first_day, last_day = min(run_days), max(run_days)
    run_id = str(last_day) if first_day == last_day else f"{first_day}_{last_day}"

    landed_df = warehouse.read_log(WEATHER_RESPONSES, since=first_day)
    responses_df = get_latest_responses_per_run(locations_df, landed_df, run_days)
    with Scratch(warehouse.spark) as scratch:
        validated_df = scratch.save(validate_responses(responses_df).drop("body"))
        quarantined_df = find_quarantined_locations(validated_df)
        if strict:
            require_empty(quarantined_df, "a location has no usable weather")

        batch_df = filter_trailing_window(explode_daily_rows(validated_df), days_back)
        if first_day != last_day:
            batch_df = latest_per_key(batch_df, WEATHER.keys, ["ingested_at"])
        write_staging = partial(warehouse.replace, WEATHER_STAGING)
        write_quarantine = partial(warehouse.record, QUARANTINED_LOCATIONS, run=run_id)
        staging_result, (_, quarantined_count) = run_concurrently(
            warehouse.spark,
            lambda: write_and_summarize(warehouse, WEATHER, write_staging, batch_df),
            lambda: write_with_count(write_quarantine, quarantined_df),
        )
    log.info("weather: %d locations set aside", quarantined_count)
    return staging_result


def load_weather(
    warehouse: Warehouse,
    run_days: Collection[date],
    days_back: int = DAYS_BACK,
    strict: bool = False,
) -> BatchSummary:
    """Run `stage_weather`, upsert the batch into bronze and return its summary."""
    staged_df, summary = stage_weather(warehouse, run_days, days_back, strict)
    upsert_batch(warehouse, WEATHER, staged_df, summary)
    publish_silver(warehouse)
    log.info("weather: %d rows processed", summary.rows)
    return summary


def ingest_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days_back: int = DAYS_BACK,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run one day's weather load and return the bronze weather table."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    load_weather(warehouse, [run_day], days_back, strict)
    return warehouse.read(WEATHER)


def replay_weather_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    days_back: int = DAYS_BACK,
    target: str | None = None,
) -> DataFrame:
    """Load every day that has landed responses and return the bronze weather table."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    run_days = list_fetch_dates(warehouse.read(WEATHER_RESPONSES))
    if run_days:
        load_weather(warehouse, run_days, days_back)
    return warehouse.read(WEATHER)
