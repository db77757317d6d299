"""The incremental price load.

A load stages its batch, merges it into bronze and only then updates the bookmarks. The merge is
idempotent, so a load interrupted at any point can be recovered by rerunning it.
"""

import logging
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.errors import RunRefused
from pumpcast.functions.conditions import all_not_null
from pumpcast.operators.ranking import latest_per_key
from pumpcast.plans.landing import get_latest_response
from pumpcast.plans.prices.bookmarks import FEED_KEY, get_bookmark, store_bookmarks
from pumpcast.plans.prices.feeds import (
    PriceRunConfig,
    link_count,
    page_links,
    with_cutoff,
    with_links,
)
from pumpcast.plans.prices.limits import DAILY_LIMITS, Limits
from pumpcast.plans.prices.policies import CATCH_UP, IN_PAGE_ORDER, LinkSelectionPolicy
from pumpcast.plans.prices.sheets import RIO_DE_JANEIRO
from pumpcast.plans.prices.staging import (
    FEED_LOADS,
    LOADED,
    StagingResult,
    stage_prices,
)
from pumpcast.plans.upserts import BatchSummary, stage_and_merge, upsert_batch
from pumpcast.settings import DEFAULT_RUN_DAY, LOOKBACK_WEEKS
from pumpcast.sources.warehouse import Warehouse, read_table
from pumpcast.tables import (
    INGESTION_STATE,
    LISTING_PAGES,
    PRICE_FEEDS,
    PRICES,
    PRICES_STAGING,
)

log = logging.getLogger(__name__)

# State table key of the main feed, which loads Rio de Janeiro prices.
MAIN_SOURCE = "anp"
MAIN_ENTITY = "combustiveis_rj"


def stage_main_feed(warehouse: Warehouse, run: PriceRunConfig) -> StagingResult:
    """Stage the main feed's new loadable workbooks and log the results.

    Raises:
        RunRefused: The feed is not configured, or its page failed to fetch or has no links.
    """
    feed_config = (
        warehouse.read(PRICE_FEEDS).filter(F.col("entity") == MAIN_ENTITY).first()
    )
    if feed_config is None:
        raise RunRefused(f"{PRICE_FEEDS.name} has no feed {MAIN_ENTITY}")
    bookmark = get_bookmark(warehouse.read(INGESTION_STATE), MAIN_SOURCE, MAIN_ENTITY)
    literal_columns = {
        "source": MAIN_SOURCE,
        "entity": MAIN_ENTITY,
        "cutoff": bookmark or run.first_cutoff,
        **asdict(RIO_DE_JANEIRO),
    }
    feed = (
        get_latest_response(
            warehouse.read_log(LISTING_PAGES), "page_id", feed_config.page_url
        )
        .select(page_links(run.site_origin).alias("links"))
        .withColumn("link_count", link_count())
        .withColumns({name: F.lit(value) for name, value in literal_columns.items()})
    )
    return stage_prices(
        warehouse, feed, run, require_links=True, only_town=RIO_DE_JANEIRO
    )


def merge_staged_prices(
    warehouse: Warehouse, summary: BatchSummary | None = None
) -> BatchSummary:
    """Upsert the staged batch into bronze."""
    warehouse.require(PRICES_STAGING, FEED_LOADS)
    return upsert_batch(warehouse, PRICES, warehouse.read(PRICES_STAGING), summary)


def publish_staged_prices(
    warehouse: Warehouse, run: PriceRunConfig, summary: BatchSummary | None = None
) -> BatchSummary:
    """Merge the staged batch, then update the bookmarks. Depends only on persisted tables."""
    summary = merge_staged_prices(warehouse, summary)
    warehouse.finish_rewrite(INGESTION_STATE)
    if summary.rows:
        loaded = warehouse.read(FEED_LOADS).filter(F.col("outcome") == LOADED)
        latest_loads = latest_per_key(
            loaded.filter(all_not_null(*FEED_KEY)),
            FEED_KEY,
            ["run_no", "new_watermark"],
        )
        store_bookmarks(warehouse, latest_loads, run.run_time)
    return summary


def load_main_feed(warehouse: Warehouse, run: PriceRunConfig) -> BatchSummary:
    """Load the main feed's new workbooks, up to the run's limits. An empty batch is not an error."""
    return publish_staged_prices(warehouse, run, stage_main_feed(warehouse, run).batch)


def stage_all_feeds(
    warehouse: Warehouse,
    run: PriceRunConfig,
    policy: LinkSelectionPolicy = IN_PAGE_ORDER,
) -> StagingResult:
    """Stage every feed's workbooks using the given link selection policy."""
    feeds = with_cutoff(
        warehouse.read(PRICE_FEEDS), warehouse.read(INGESTION_STATE), run
    )
    feeds = with_links(feeds, warehouse.read_log(LISTING_PAGES), run.site_origin)
    return stage_prices(warehouse, feeds, run, policy)


def load_all_feeds(
    warehouse: Warehouse,
    run: PriceRunConfig,
    policy: LinkSelectionPolicy = IN_PAGE_ORDER,
) -> BatchSummary:
    """Load every feed using the given link selection policy. Failures are isolated per feed."""
    return publish_staged_prices(
        warehouse, run, stage_all_feeds(warehouse, run, policy).batch
    )


def ingest_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    lookback_weeks: int = LOOKBACK_WEEKS,
    limits: Limits = DAILY_LIMITS,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the main feed and return the bronze prices table.

    If the feed, its page or its links are missing, the load aborts without writing. With `strict`,
    this raises `RunRefused`. Otherwise the error is logged and the table is returned unchanged.
    """
    warehouse = Warehouse(spark, target, upstream=data_dir)
    try:
        load_main_feed(
            warehouse, PriceRunConfig(run_day, lookback_weeks, limits=limits)
        )
    except RunRefused as exc:
        if strict:
            raise
        log.error("the price load was refused: %s", exc)
    return warehouse.read(PRICES)


def resume_price_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    lookback_weeks: int = LOOKBACK_WEEKS,
    limits: Limits = DAILY_LIMITS,
    target: str | None = None,
) -> DataFrame:
    """Simulate a worst-case interruption and return the state table after recovery.

    The main feed's load stops between the merge and the bookmark update. It then restarts from
    persisted tables only, and must produce the same result as an uninterrupted run.
    """
    run = PriceRunConfig(run_day, lookback_weeks, limits=limits)
    warehouse = Warehouse(spark, target, upstream=data_dir)
    try:
        stage_main_feed(warehouse, run)
        merge_staged_prices(warehouse)
        warehouse = Warehouse(spark, str(warehouse.root), upstream=data_dir)
        load_main_feed(warehouse, run)
    except RunRefused as exc:
        log.error("the price load was refused: %s", exc)
    return warehouse.read(INGESTION_STATE)


def ingest_prices_all_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    lookback_weeks: int = LOOKBACK_WEEKS,
    limits: Limits = DAILY_LIMITS,
    target: str | None = None,
) -> DataFrame:
    """Load all feeds in a single run and return each feed's load results."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    load_all_feeds(warehouse, PriceRunConfig(run_day, lookback_weeks, limits=limits))
    return warehouse.read(FEED_LOADS).drop("source", "run_no")


def backfill_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    lookback_weeks: int = LOOKBACK_WEEKS,
    limits: Limits = DAILY_LIMITS,
    target: str | None = None,
) -> DataFrame:
    """Load all feeds with no file limit, so that no week is skipped, and return bronze prices."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    load_all_feeds(
        warehouse,
        PriceRunConfig(run_day, lookback_weeks, limits=replace(limits, files=None)),
    )
    return warehouse.read(PRICES)


def catch_up_price_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    lookback_weeks: int = LOOKBACK_WEEKS,
    limits: Limits = DAILY_LIMITS,
    target: str | None = None,
) -> DataFrame:
    """Replay single-file loads until every feed is caught up, and return what each run loaded."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    load_all_feeds(
        warehouse, PriceRunConfig(run_day, lookback_weeks, limits=limits), CATCH_UP
    )
    runs = warehouse.read(FEED_LOADS).filter(F.col("outcome") == LOADED)
    return runs.select(
        "entity", "run_no", "cutoff", "url", "rows_loaded", "new_watermark"
    )


def skipped_price_links(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    lookback_weeks: int = LOOKBACK_WEEKS,
) -> DataFrame:
    """Dry-run a load without limits and return the new links that yield no prices, with reasons."""
    dry_run_warehouse = Warehouse(spark, upstream=data_dir)
    return stage_all_feeds(
        dry_run_warehouse, PriceRunConfig(run_day, lookback_weeks)
    ).skipped


def merge_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert the batch staged in `data_dir` by another job and return the bronze prices table."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    batch = read_table(spark, data_dir, PRICES_STAGING)
    stage_and_merge(warehouse, PRICES, PRICES_STAGING, batch, strict)
    return warehouse.read(PRICES)
