"""Incremental load bookmarks: the maximum date in the last batch loaded by each feed."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.operators.joins import salted_join, shuffle_unless_small
from pumpcast.operators.merge import upsert_by_key
from pumpcast.settings import DEFAULT_RUN_DAY, scheduled_time
from pumpcast.sources.warehouse import Warehouse, read_table
from pumpcast.tables import INGESTION_STATE, PRICE_FEEDS, PRICES_STAGING

FEED_KEY = list(INGESTION_STATE.keys)


def with_bookmark(feeds: DataFrame, state: DataFrame) -> DataFrame:
    """Add each feed's latest stored `last_loaded_date`, or null if it has none."""
    bookmarks = state.groupBy(*FEED_KEY).agg(
        F.max("last_loaded_date").alias("last_loaded_date")
    )
    return feeds.join(shuffle_unless_small(bookmarks), FEED_KEY, "left")


def get_bookmark(state: DataFrame, source: str, entity: str) -> date | None:
    """Return a single feed's latest `last_loaded_date`, or None if it has none."""
    feed_state = state.filter((F.col("source") == source) & (F.col("entity") == entity))
    latest_row = (
        feed_state.orderBy(F.desc_nulls_last("last_loaded_date"))
        .select("last_loaded_date")
        .first()
    )
    return latest_row.last_loaded_date if latest_row else None


def compute_batch_watermarks(feeds: DataFrame, batch: DataFrame) -> DataFrame:
    """Return feeds whose location is in the batch, with its maximum date as `new_watermark`."""
    max_dates = batch.groupBy("location_key").agg(F.max("date").alias("new_watermark"))
    return salted_join(feeds, max_dates, ["location_key"])


def store_bookmarks(
    warehouse: Warehouse,
    feeds: DataFrame,
    run_time: datetime,
    forward_only: bool = False,
) -> None:
    """Upsert each feed's `new_watermark`. Call this only after its prices are in bronze.

    The stored date is overwritten, so older data moves a bookmark back unless `forward_only` is set.
    """
    state = warehouse.read(INGESTION_STATE)
    watermark = F.col("new_watermark")
    if forward_only:
        feeds = with_bookmark(feeds, state)
        watermark = F.greatest(watermark, "last_loaded_date")
    updates = feeds.select(
        *FEED_KEY,
        watermark.alias("last_loaded_date"),
        F.lit(run_time).alias("updated_at"),
    )
    warehouse.rewrite(INGESTION_STATE, upsert_by_key(state, updates, FEED_KEY))


def advance_watermarks(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = scheduled_time(DEFAULT_RUN_DAY),
    forward_only: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Set each feed's bookmark to its maximum staged date and return the state table."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    batch = read_table(spark, data_dir, PRICES_STAGING)
    feeds = compute_batch_watermarks(warehouse.read(PRICE_FEEDS), batch)
    store_bookmarks(warehouse, feeds, run_time, forward_only)
    return warehouse.read(INGESTION_STATE)
