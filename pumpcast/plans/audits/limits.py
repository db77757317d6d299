"""Audit which available prices are excluded by the limits of the daily price load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.operators.joins import salted_join
from pumpcast.plans.prices.downloads import select_best_sheets, select_parsed_prices
from pumpcast.plans.prices.feeds import (
    PriceRunConfig,
    new_links,
    with_cutoff,
    with_links,
)
from pumpcast.plans.prices.limits import (
    DAILY_LIMITS,
    FILE_LIMIT,
    LINK_LIMIT,
    NO_LIMITS,
    Limits,
    exceeds_limit,
    log_exclusions,
)
from pumpcast.plans.prices.policies import first_loadable
from pumpcast.plans.prices.sheets import TOWN_KEY
from pumpcast.plans.prices.staging import (
    LINK_KEY,
    compute_linked_sheet_means,
    evaluate_links,
)
from pumpcast.settings import DEFAULT_RUN_DAY, LOOKBACK_WEEKS
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import INGESTION_STATE, LISTING_PAGES, PRICE_FEEDS


def extract_available_prices(
    links: DataFrame, sheets: DataFrame, limits: Limits
) -> DataFrame:
    """Return all of each link's prices for its feed's town, with the limit (if any) excluding them."""
    evaluated_links = evaluate_links(links, select_best_sheets(sheets, limits), limits)
    loaded_links = first_loadable(
        evaluated_links.filter("rows_loaded > 0"), limits
    ).select(*LINK_KEY, "run_no")
    exclusion_reason = F.coalesce(
        F.when(exceeds_limit("link_pos", limits.links), LINK_LIMIT),
        limits.sheet_cut(),
        F.when(F.isnull("run_no"), FILE_LIMIT),
    )
    prices = select_parsed_prices(select_best_sheets(sheets, NO_LIMITS))
    return (
        salted_join(links, prices, ["url", *TOWN_KEY], packed=True)
        .join(loaded_links, LINK_KEY, "left")
        .withColumn("cut_by", exclusion_reason)
        .select(
            *LINK_KEY,
            "url",
            "sheet_idx",
            "header_row",
            "date",
            "product",
            "price",
            "cut_by",
        )
    )


def find_prices_excluded_by_limits(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    lookback_weeks: int = LOOKBACK_WEEKS,
    limits: Limits = DAILY_LIMITS,
) -> DataFrame:
    """Return every new price on each feed's page, with a null `cut_by` if `limits` allow it.

    This is a dry run that loads nothing. It logs the number of prices excluded by each limit.
    """
    warehouse = Warehouse(spark, upstream=data_dir)
    config = PriceRunConfig(run_day, lookback_weeks)
    feeds = with_cutoff(
        warehouse.read(PRICE_FEEDS), warehouse.read(INGESTION_STATE), config
    )
    feeds = with_links(feeds, warehouse.read_log(LISTING_PAGES), config.site_origin)
    with Scratch(spark) as scratch:
        links = scratch.save(
            feeds.select("entity", *TOWN_KEY, F.inline(new_links(F.col("cutoff"))))
        )
        sheets = scratch.save(compute_linked_sheet_means(warehouse, links, config))
        prices = Scratch(spark).save(extract_available_prices(links, sheets, limits))
    log_exclusions(prices, "prices")
    return prices
