"""End-to-end pipeline: fetch, land, stage and merge, then rebuild and check the star schema.

Every step is idempotent, so to retry, rerun on the same day. A rerun repeats only the requests
whose response is missing or unusable, and loads the results.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.errors import RunRefused
from pumpcast.operators.joins import shuffle_unless_small, union_all
from pumpcast.plans.landing import read_responses_for_day
from pumpcast.plans.prices.feeds import PriceRunConfig, with_cutoff, with_links
from pumpcast.plans.prices.fetch import fetch_prices
from pumpcast.plans.prices.load import publish_staged_prices
from pumpcast.plans.prices.staging import PRICE_BATCH, stage_prices
from pumpcast.plans.star.checks import CheckReport, run_star_checks
from pumpcast.plans.star.models import build_star
from pumpcast.plans.upserts import upsert_batch
from pumpcast.plans.weather.load import stage_weather
from pumpcast.plans.weather.requests import (
    fetch_weather,
    deduplicate_geocoded_locations,
)
from pumpcast.session import run_concurrently
from pumpcast.settings import DAYS_BACK
from pumpcast.sources.http import Transport, fetch_urls
from pumpcast.sources.parquet import create_literal_df
from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import (
    INGESTION_STATE,
    LISTING_PAGES,
    LOCATIONS,
    PRICE_FEEDS,
    PRICE_FILES,
    PRICES,
    WEATHER,
    WEATHER_RESPONSES,
    Table,
)

log = logging.getLogger(__name__)

CALL_LOG = Table(
    "call_log",
    {
        "kind": "string",
        "target": "string",
        "status": "int",
        "rows_added": "bigint",
        "rows_updated": "bigint",
    },
    keys=("kind", "target"),
    is_log=True,
)

# Snapshot of the bookmarks at the start of the day's first run. Reruns start from it, because the
# first run may have advanced a bookmark past a workbook that failed.
INITIAL_STATE = Table(
    "ingestion_state_at_opening", INGESTION_STATE.columns, is_log=True
)

# Maps each kind of call to its response log and the column that identifies the request target.
CALL_SOURCES = {
    "weather": (WEATHER_RESPONSES, "location_key"),
    "listing": (LISTING_PAGES, "url"),
    "workbook": (PRICE_FILES, "url"),
}


@dataclass(frozen=True)
class DailyRunResult:
    """The day's call log rows, the reason for each refused load, and the star schema checks."""

    calls: DataFrame
    refused: dict[str, str]
    checks: CheckReport


def fetch_and_load_day(
    warehouse: Warehouse,
    run: PriceRunConfig,
    *,
    transport: Transport = fetch_urls,
    days_back: int = DAYS_BACK,
    strict: bool = False,
) -> DailyRunResult:
    """Fetch and load the day's weather and each feed's new prices, then rebuild the star schema.

    A load with no geocoded locations or no links is refused, and the remaining steps still run.

    Raises:
        RejectedInput: If `strict` is set and a location has no usable weather. Responses are
            landed, but neither bronze table is written.
    """
    refusal_reasons = {}

    def stage_or_empty(
        load_name: str, stage_fn: Callable[[], DataFrame], table: Table
    ) -> DataFrame:
        try:
            return stage_fn()
        except RunRefused as exc:
            log.error("the %s load was refused: %s", load_name, exc)
            refusal_reasons[load_name] = str(exc)
            return create_literal_df(warehouse.spark, table)

    def fetch_and_stage_weather() -> DataFrame:
        locations_df = deduplicate_geocoded_locations(warehouse.read(LOCATIONS))
        fetch_weather(
            warehouse,
            locations_df,
            run.run_time,
            days_back,
            transport=transport,
            strict=False,
        )
        staged_df, _ = stage_weather(warehouse, [run.run_day], days_back, strict)
        return staged_df

    def fetch_and_stage_prices() -> DataFrame:
        feeds_df = warehouse.read(PRICE_FEEDS)
        state_df = _snapshot_initial_state(warehouse, run)
        fetch_prices(warehouse, feeds_df, state_df, run, transport=transport)
        pages_df = read_responses_for_day(warehouse, LISTING_PAGES, run.run_day)
        feeds_df = with_links(
            with_cutoff(feeds_df, state_df, run), pages_df, run.site_origin
        )
        stage_prices(warehouse, feeds_df, run, require_links=True)
        return warehouse.read(PRICE_BATCH)

    def merge_weather_and_build_star() -> CheckReport:
        upsert_batch(warehouse, WEATHER, weather_df)
        build_star(warehouse)
        return run_star_checks(warehouse)

    def merge_prices() -> None:
        if "prices" not in refusal_reasons:
            publish_staged_prices(warehouse, run)

    weather_df, prices_df = run_concurrently(
        warehouse.spark,
        lambda: stage_or_empty("weather", fetch_and_stage_weather, WEATHER),
        lambda: stage_or_empty("prices", fetch_and_stage_prices, PRICE_BATCH),
    )
    calls_df = warehouse.record(
        CALL_LOG,
        _build_call_log(warehouse, run, weather_df, prices_df),
        str(run.run_day),
    )
    check_report, _ = run_concurrently(
        warehouse.spark, merge_weather_and_build_star, merge_prices
    )
    return DailyRunResult(calls_df, refusal_reasons, check_report)


def _snapshot_initial_state(warehouse: Warehouse, run: PriceRunConfig) -> DataFrame:
    if warehouse.has_recorded(INITIAL_STATE, str(run.run_day)):
        return warehouse.recorded(INITIAL_STATE, str(run.run_day))
    return warehouse.record(
        INITIAL_STATE, warehouse.read(INGESTION_STATE), str(run.run_day)
    )


def _build_call_log(
    warehouse: Warehouse,
    run: PriceRunConfig,
    weather_df: DataFrame,
    prices_df: DataFrame,
) -> DataFrame:
    """Return the day's calls with their latest status and pending bronze insert/update counts."""

    def get_latest_statuses(kind: str) -> DataFrame:
        log_table, target_column = CALL_SOURCES[kind]
        return (
            read_responses_for_day(warehouse, log_table, run.run_day)
            .groupBy(F.col(target_column).alias("target"))
            .agg(
                F.max_by("status", F.struct("fetched_at", *log_table.keys)).alias(
                    "status"
                )
            )
            .withColumn("kind", F.lit(kind))
        )

    def count_upserts(kind: str, batch_df: DataFrame, bronze_table: Table) -> DataFrame:
        existing_df = warehouse.read(
            bronze_table, warehouse.parts_of(bronze_table, batch_df)
        )
        existing_keys_df = (
            existing_df.select(*bronze_table.keys)
            .distinct()
            .withColumn("is_known", F.lit(True))
        )
        return (
            batch_df.join(
                shuffle_unless_small(existing_keys_df), list(bronze_table.keys), "left"
            )
            .groupBy(F.col(CALL_SOURCES[kind][1]).alias("target"))
            .agg(
                F.count_if(F.isnull("is_known")).alias("rows_added"),
                F.count("is_known").alias("rows_updated"),
            )
            .withColumn("kind", F.lit(kind))
        )

    upsert_counts_df = count_upserts("weather", weather_df, WEATHER).union(
        count_upserts("workbook", prices_df, PRICES)
    )
    calls_df = union_all(map(get_latest_statuses, CALL_SOURCES)).join(
        upsert_counts_df, list(CALL_LOG.keys), "left"
    )
    return calls_df.fillna(0, ["rows_added", "rows_updated"])
