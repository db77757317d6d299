"""Backfill missing weeks in bronze prices from the workbook archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.operators.ranking import first_per_key
from pumpcast.plans.prices.archive import (
    aggregate_price_totals,
    read_price_records,
    compute_weekly_means,
)
from pumpcast.plans.prices.limits import NO_LIMITS
from pumpcast.plans.prices.sheets import TOWN_KEY, with_price_labels
from pumpcast.plans.upserts import insert_missing
from pumpcast.settings import DEFAULT_RUN_DAY, scheduled_time
from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import PRICE_FEEDS, PRICES


def select_archived_prices(records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Select one price per date, feed location and product, from the workbook with most rows for it.

    Prices are deduplicated per town before the join to limit fan-out, since a town may appear in
    every workbook and in many feeds.
    """
    order_by = [F.desc("row_count"), "url", *TOWN_KEY]
    weekly_means = compute_weekly_means(aggregate_price_totals(records), TOWN_KEY)
    town_prices = first_per_key(weekly_means, [*TOWN_KEY, "date", "product"], order_by)
    location_prices = town_prices.join(
        feeds.select(*TOWN_KEY, "location_key").distinct(), list(TOWN_KEY)
    )
    return with_price_labels(first_per_key(location_prices, PRICES.keys, order_by))


def restore_missing_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = scheduled_time(DEFAULT_RUN_DAY),
    target: str | None = None,
) -> DataFrame:
    """Insert the feeds' missing prices into bronze and return them with their workbook URL.

    Sheets without a date column are skipped, since the run date is not a valid fallback for
    archived data. Bookmarks are not updated.
    """
    warehouse = Warehouse(spark, target, upstream=data_dir)
    records = read_price_records(spark, data_dir, run_day=None, limits=NO_LIMITS)
    prices = select_archived_prices(records, warehouse.read(PRICE_FEEDS))
    batch = prices.withColumn("ingested_at", F.lit(run_time)).select(
        "url", *PRICES.columns
    )
    return insert_missing(warehouse, PRICES, batch)
