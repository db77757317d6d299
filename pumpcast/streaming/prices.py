"""Streaming jobs that update prices and the workbook link register as downloads and pages arrive."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pumpcast.functions.statuses import OK
from pumpcast.operators.joins import salted_join, shuffle_unless_small
from pumpcast.operators.ranking import first_per_key, order_desc_nulls_last
from pumpcast.plans.prices.downloads import (
    FILE_COLUMNS,
    SKIPPED_FILES,
    select_best_sheets,
    select_parsed_prices,
    find_excluded_price_sheets,
    compute_sheet_means,
)
from pumpcast.plans.prices.feeds import page_links
from pumpcast.plans.prices.limits import NO_LIMITS, Limits, record_exclusions
from pumpcast.plans.prices.sheets import TOWN_KEY
from pumpcast.plans.upserts import upsert_by_precedence
from pumpcast.session import run_concurrently
from pumpcast.settings import DEFAULT_RUN_DAY, SITE_ORIGIN
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse
from pumpcast.streaming.runner import ROCKSDB_STATE_STORE_PROVIDER, start_stream
from pumpcast.tables import PRICES, Table

# Bronze prices plus each row's source file and feed, which break ties during upserts.
STREAMED_PRICES = Table(
    "bronze_prices_streamed",
    {**PRICES.columns, "file_id": "bigint", "entity": "string"},
    PRICES.keys,
    month_of="date",
)

LINK_REGISTER = Table(
    "workbook_link_register",
    {
        "url": "string",
        "week_end": "date",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "snapshot_count": "bigint",
    },
    keys=("url", "week_end"),
    month_of="week_end",
)

DOWNLOAD_QUEUE = Table(
    "download_queue", {"url": "string", "week_end": "date"}, is_log=True
)


def _newest_file_first() -> list[Column]:
    return order_desc_nulls_last(["ingested_at", "file_id"])


def prices_for_feeds(parsed_df: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Return the latest price per town, date and product for each location mapped to that town.

    Both sides are deduplicated before the join, since a town may be in every file and many feeds.
    """
    latest_df = first_per_key(
        select_parsed_prices(parsed_df),
        [*TOWN_KEY, "date", "product"],
        _newest_file_first(),
    )
    town_locations_df = feeds_df.groupBy(*TOWN_KEY, "location_key").agg(
        F.min("entity").alias("entity")
    )
    return latest_df.join(shuffle_unless_small(town_locations_df), list(TOWN_KEY))


def files_of_no_feed(parsed_df: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Return the parsed downloads that have no price matching any feed, with their outcome."""
    feed_towns_df = (
        feeds_df.select(*TOWN_KEY).distinct().withColumn("is_read", F.lit(True))
    )
    return (
        salted_join(parsed_df, feed_towns_df, TOWN_KEY, "left", packed=True)
        .groupBy(*FILE_COLUMNS, "outcome")
        .agg(F.count("is_read").alias("prices"))
        .filter("prices = 0")
        .replace(OK, "no_rows", "outcome")
    )


def start_price_workbooks(
    warehouse: Warehouse,
    files: DataFrame,
    feeds_df: DataFrame,
    run_day: date = DEFAULT_RUN_DAY,
    trigger_interval: str | None = None,
    limits: Limits = NO_LIMITS,
) -> StreamingQuery:
    """Parse downloads as they arrive and upsert the prices for all feeds.

    The latest file takes precedence, so a reissued workbook updates earlier prices. `run_day` is
    used as the price date for sheets without a date column.
    """

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        precedence = [*_newest_file_first(), F.asc("entity")]
        with Scratch(warehouse.spark) as scratch:
            sheet_means_df = scratch.save(compute_sheet_means(batch_df, run_day))
            parsed_df = scratch.save(select_best_sheets(sheet_means_df, limits))
            prices_df = prices_for_feeds(parsed_df, feeds_df)
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.record(
                    SKIPPED_FILES, files_of_no_feed(parsed_df, feeds_df), run_id
                ),
                lambda: record_exclusions(
                    warehouse,
                    run_id,
                    find_excluded_price_sheets(sheet_means_df, limits),
                ),
                lambda: upsert_by_precedence(
                    warehouse, STREAMED_PRICES, scratch.save(prices_df), precedence
                ),
            )

    return start_stream(
        warehouse, "price_workbooks", files, process_batch, trigger_interval
    )


def start_link_watch(
    warehouse: Warehouse,
    pages: DataFrame,
    site_origin: str = SITE_ORIGIN,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Track when each workbook link was seen, and queue each new link for download once.

    Counts are kept in Spark's state store, so replayed batches and duplicate snapshots are not
    counted twice. The state grows with the links and snapshots, so it is kept on disk in RocksDB.
    """
    snapshots_df = pages.select(
        "page_id", "fetched_at", page_links(site_origin).alias("links")
    )
    links_df = snapshots_df.dropDuplicates(["page_id"]).select(
        "fetched_at", F.inline("links")
    )
    register_df = links_df.groupBy("url", "week_end").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("snapshot_count"),
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        with Scratch(warehouse.spark) as scratch:
            updates_df = scratch.save(batch_df)
            # Write the queue first and keep it on replay, when the register may already have every link.
            if not warehouse.has_recorded(DOWNLOAD_QUEUE, run_id):
                existing_df = warehouse.read(
                    LINK_REGISTER, warehouse.parts_of(LINK_REGISTER, updates_df)
                )
                warehouse.record(
                    DOWNLOAD_QUEUE,
                    updates_df.join(existing_df, "url", "left_anti"),
                    run_id,
                )
            upsert_by_precedence(
                warehouse,
                LINK_REGISTER,
                updates_df,
                order_desc_nulls_last(["snapshot_count"]),
            )

    return start_stream(
        warehouse,
        "link_watch",
        register_df,
        process_batch,
        trigger_interval,
        "update",
        state_partitions,
        ROCKSDB_STATE_STORE_PROVIDER,
    )
