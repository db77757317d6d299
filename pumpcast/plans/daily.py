"""Daily pipeline: load weather and prices, rebuild and check the star schema, then summarize."""

import logging
from collections import Counter
from collections.abc import Callable
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.errors import RunRefused
from pumpcast.operators.checks import require_non_empty
from pumpcast.operators.joins import union_all
from pumpcast.plans.landing import read_responses_for_day
from pumpcast.plans.prices.feeds import PriceRunConfig
from pumpcast.plans.prices.limits import DAILY_LIMITS, Limits
from pumpcast.plans.prices.load import publish_staged_prices, stage_main_feed
from pumpcast.plans.star.checks import CHECK_RESULTS, GOLD_TABLES, run_star_checks
from pumpcast.plans.star.facts import build_silver_weather_by_range
from pumpcast.plans.star.models import SILVER_WEATHER, build_star, publish_silver
from pumpcast.plans.weather.load import load_weather
from pumpcast.session import run_concurrently
from pumpcast.settings import DAYS_BACK, DEFAULT_RUN_DAY, LOOKBACK_WEEKS
from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import INGESTION_STATE, PRICES, WEATHER, WEATHER_RESPONSES

log = logging.getLogger(__name__)

DATE_COLUMNS = ("date", "date_day", "last_loaded_date")


class _StepRunner:
    """Runs a day's dependent jobs in order, writing success markers so a restart can skip them.

    A job that raises `RunRefused` is retried on restart, so downstream jobs get no marker either.
    """

    def __init__(self, warehouse: Warehouse, run_day: date):
        self._markers = warehouse.root / "_finished" / run_day.isoformat()
        self.refused: list[str] = []

    def run(self, name: str, job: Callable[[], object]) -> None:
        """Run a job unless its success marker already exists."""
        marker = self._markers / name
        if marker.exists():
            log.info("%s has already finished", name)
            return
        try:
            job()
        except RunRefused as exc:
            log.error("%s was refused: %s", name, exc)
            self.refused.append(name)
        if not self.refused:
            marker.touch()


def run_day_jobs(
    warehouse: Warehouse,
    run: PriceRunConfig,
    days_back: int = DAYS_BACK,
    strict: bool = False,
) -> list[str]:
    """Run the day's unfinished jobs and return the names of those that raised `RunRefused`.

    A refused load does not block the other loads or the star schema build. The weather load is
    refused until a response has landed for the day, so a rerun after the fetch still loads it.
    """

    def load_landed_weather() -> None:
        responses_df = read_responses_for_day(warehouse, WEATHER_RESPONSES, run.run_day)
        require_non_empty(responses_df, f"no weather has been fetched on {run.run_day}")
        load_weather(warehouse, [run.run_day], days_back, strict)

    def run_weather_and_star_steps() -> list[str]:
        runner = _StepRunner(warehouse, run.run_day)
        runner.run("load_weather", load_landed_weather)
        runner.run("build_star", lambda: build_star(warehouse))
        runner.run("check_star", lambda: run_star_checks(warehouse))
        return runner.refused

    def run_price_steps() -> list[str]:
        # Separate steps, so a restart after the bookmark advances cannot select a different file.
        runner = _StepRunner(warehouse, run.run_day)
        runner.run("stage_prices", lambda: stage_main_feed(warehouse, run))
        if not runner.refused:
            runner.run("publish_prices", lambda: publish_staged_prices(warehouse, run))
        return runner.refused

    return list(
        chain(
            *run_concurrently(
                warehouse.spark, run_weather_and_star_steps, run_price_steps
            )
        )
    )


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, location count, date range and number of failed checks."""
    stored_tables = (WEATHER, PRICES, INGESTION_STATE, *GOLD_TABLES)
    dfs_by_name = {table.name: warehouse.read(table) for table in stored_tables}
    publish_silver(warehouse)
    dfs_by_name[SILVER_WEATHER.name] = build_silver_weather_by_range(
        dfs_by_name[WEATHER.name]
    )
    failure_counts = Counter(
        row.model for row in warehouse.read(CHECK_RESULTS).collect() if not row.passed
    )
    return union_all(
        _summarize_table(name, df, failure_counts[name])
        for name, df in dfs_by_name.items()
    )


def _summarize_table(table_name: str, rows: DataFrame, failed_checks: int) -> DataFrame:
    date_col = next(
        (name for name in DATE_COLUMNS if name in rows.columns),
        F.lit(None).cast("date"),
    )
    has_location_key = "location_key" in rows.columns
    location_count = (
        F.count_distinct("location_key")
        if has_location_key
        else F.lit(None).cast("bigint")
    )
    return rows.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        location_count.alias("location_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.lit(failed_checks).cast("bigint").alias("failed_checks"),
    )


def run_daily_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days_back: int = DAYS_BACK,
    lookback_weeks: int = LOOKBACK_WEEKS,
    limits: Limits = DAILY_LIMITS,
    target: str | None = None,
) -> DataFrame:
    """Run or resume a day's jobs, then return a summary of the seven tables."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    run_day_jobs(
        warehouse, PriceRunConfig(run_day, lookback_weeks, limits=limits), days_back
    )
    return summarize_tables(warehouse)
