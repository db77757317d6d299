"""The first stage of a price load: build a staged batch from landed pages and downloads.

All feeds are processed together in a few joins. Each workbook is parsed once, regardless of how
many feeds reference it, and only if at least one of them is eligible to load it.
"""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.errors import RunRefused
from pumpcast.functions.conditions import first_matching_label
from pumpcast.functions.statuses import OK
from pumpcast.operators.joins import salted_join, shuffle_unless_small
from pumpcast.operators.observed import write_with_count, write_with_metrics
from pumpcast.operators.ranking import first_per_key
from pumpcast.plans.landing import get_latest_responses
from pumpcast.plans.prices.downloads import (
    select_best_sheets,
    select_parsed_prices,
    find_excluded_price_sheets,
    compute_sheet_means,
)
from pumpcast.plans.prices.feeds import PriceRunConfig, new_links
from pumpcast.plans.prices.limits import (
    FILE_LIMIT,
    LINK_LIMIT,
    NO_LIMITS,
    Limits,
    exceeds_limit,
    record_exclusions,
)
from pumpcast.plans.prices.policies import IN_PAGE_ORDER, LinkSelectionPolicy
from pumpcast.plans.prices.sheets import TOWN_KEY, Town
from pumpcast.plans.upserts import BatchSummary, write_and_summarize
from pumpcast.session import run_concurrently
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import PRICE_FILES, PRICES, PRICES_STAGING, Table

log = logging.getLogger(__name__)

# Results of the last price load: one row per feed and loaded link, or one row if a feed loaded none.
FEED_LOADS = Table(
    "price_feed_loads",
    {
        "source": "string",
        "entity": "string",
        "run_no": "int",
        "cutoff": "date",
        "link_count": "bigint",
        "outcome": "string",
        "url": "string",
        "rows_loaded": "bigint",
        "mean_price": "double",
        "new_watermark": "date",
    },
)

SKIPPED_LINKS = Table(
    "skipped_price_links",
    {"entity": "string", "link_pos": "int", "url": "string", "reason": "string"},
    is_log=True,
)

# The staging table as written by this job, with the source workbook URL of each price.
PRICE_BATCH = Table(
    PRICES_STAGING.name, {**PRICES.columns, "url": "string"}, PRICES.keys
)

LINK_KEY = ["entity", "link_pos"]
LOADED = "loaded"


class StagingResult(NamedTuple):
    """The summary of a staged batch, and the skipped links that produced no prices."""

    batch: BatchSummary
    skipped: DataFrame


def compute_linked_sheet_means(
    warehouse: Warehouse,
    links: DataFrame,
    run: PriceRunConfig,
    town: Town | None = None,
) -> DataFrame:
    """Apply `compute_sheet_means` to the latest download of each URL within the link limit."""
    eligible_links = links.filter(~exceeds_limit("link_pos", run.limits.links))
    downloads = get_latest_responses(
        warehouse.read_log(PRICE_FILES), "file_id", eligible_links
    )
    return compute_sheet_means(downloads, run.run_day, town, run.day_first)


def evaluate_links(links: DataFrame, parsed: DataFrame, limits: Limits) -> DataFrame:
    """Return the links within the limit, with price stats for their feed's town (null if none)."""
    price_stats = (
        select_parsed_prices(parsed)
        .groupBy("url", *TOWN_KEY)
        .agg(
            F.count("*").alias("rows_loaded"),
            F.avg("price").alias("mean_price"),
            F.max("date").alias("new_watermark"),
        )
    )
    eligible_links = links.filter(~exceeds_limit("link_pos", limits.links))
    return salted_join(
        eligible_links, price_stats, ["url", *TOWN_KEY], "left", packed=True
    )


def find_skipped_links(evaluated_links: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the links that produced no prices for their feed, with a `reason` column."""
    outcomes = parsed.groupBy("url").agg(F.min("outcome").alias("outcome"))
    reasons = {"not_downloaded": F.isnull("outcome"), "no_rows": F.col("outcome") == OK}
    skipped = evaluated_links.filter("rows_loaded IS NULL")
    skipped = salted_join(skipped, outcomes, ["url"], "left", packed=True)
    return skipped.withColumn(
        "reason", F.coalesce(first_matching_label(reasons), "outcome")
    )


def build_price_batch(selected_links: DataFrame, parsed: DataFrame) -> DataFrame:
    """Build one bronze row per price key, deduplicating by link precedence, then lowest entity."""
    order = ["precedence", "entity"]
    unique_links = first_per_key(
        selected_links, ["url", *TOWN_KEY, "location_key"], order
    )
    unique_links = unique_links.select("url", *TOWN_KEY, "location_key", *order)
    prices = salted_join(
        unique_links, select_parsed_prices(parsed), ["url", *TOWN_KEY], packed=True
    )
    return first_per_key(prices, PRICES.keys, order).select(*PRICE_BATCH.columns)


def summarize_feed_loads(
    feeds: DataFrame, selected_links: DataFrame, limits: Limits
) -> DataFrame:
    """Return each feed's loaded links, or an `outcome` explaining why it loaded none."""
    first_new_pos = F.get(new_links(F.col("cutoff")), 0)["link_pos"]
    outcomes = {
        LOADED: F.isnotnull("url"),
        "no_links": F.col("link_count") == 0,
        "nothing_loadable": F.isnotnull(first_new_pos)
        & ~exceeds_limit(first_new_pos, limits.links),
    }
    loads = selected_links.withColumnRenamed("cutoff", "run_cutoff").select(
        "entity",
        "run_no",
        "run_cutoff",
        "url",
        "rows_loaded",
        "mean_price",
        "new_watermark",
    )
    return (
        feeds.join(shuffle_unless_small(loads), "entity", "left")
        .withColumn("outcome", first_matching_label(outcomes, "up_to_date"))
        .withColumn("cutoff", F.coalesce("run_cutoff", "cutoff"))
        .fillna(0, ["rows_loaded"])
    )


def find_excluded_links(
    links: DataFrame,
    evaluated_links: DataFrame,
    selected_links: DataFrame,
    limits: Limits,
) -> DataFrame:
    """Return the new links that exceed the link limit, or have prices but were not selected."""
    over_limit = links.filter(exceeds_limit("link_pos", limits.links)).withColumn(
        "cut_by", F.lit(LINK_LIMIT)
    )
    selected_keys = shuffle_unless_small(selected_links.select(*LINK_KEY))
    unselected = evaluated_links.filter("rows_loaded > 0").join(
        selected_keys, LINK_KEY, "left_anti"
    )
    excluded = over_limit.unionByName(
        unselected.withColumn("cut_by", F.lit(FILE_LIMIT))[over_limit.columns]
    )
    return excluded.filter("week_end IS NULL OR week_end > cutoff")


def stage_prices(
    warehouse: Warehouse,
    feeds: DataFrame,
    run: PriceRunConfig,
    policy: LinkSelectionPolicy = IN_PAGE_ORDER,
    require_links: bool = False,
    only_town: Town | None = None,
) -> StagingResult:
    """Overwrite the staged batch and the per-feed load results. Bronze is not modified.

    `feeds` must include `cutoff` and `links`. Links that failed to download or produced no prices
    are recorded and returned. Links and sheets excluded by the run's limits are also recorded.
    Logs the link count, the earliest cutoff and the staged row count. For a single feed, pass
    `only_town` so that its small sets of links and prices are joined without shuffles.

    Raises:
        RunRefused: `require_links` is set and no feed's page has a link. Nothing is written.
    """
    limits, run_day = run.limits, str(run.run_day)
    record_skipped = partial(warehouse.record, SKIPPED_LINKS, run=run_day)
    write_staging = partial(warehouse.replace, PRICE_BATCH)
    if not policy.looks_behind_cutoff:
        feeds = feeds.withColumn("links", new_links(F.col("cutoff")))

    def report_exclusions() -> None:
        if limits != NO_LIMITS:
            exclusions = find_excluded_links(
                links, evaluated_links, selected_links, limits
            ), find_excluded_price_sheets(sheets, limits)
            record_exclusions(warehouse, run_day, *exclusions)

    def materialize(df: DataFrame) -> DataFrame:
        materialized = scratch.save(df)
        return materialized.coalesce(1) if only_town else materialized

    def materialize_for_joins(df: DataFrame) -> DataFrame:
        """Hint a sort-merge join on single partitions to avoid the extra job a broadcast needs."""
        return materialize(df).hint("merge") if only_town else materialize(df)

    with Scratch(warehouse.spark) as scratch:
        feeds, metrics = write_with_metrics(
            materialize,
            feeds,
            links=F.sum("link_count"),
            cutoff=F.min("cutoff").cast("string"),
        )
        if require_links and not metrics["links"]:
            raise RunRefused("the listing page has no workbook link")

        links = feeds.select(
            "entity", *TOWN_KEY, "location_key", "cutoff", F.inline("links")
        )
        sheets = materialize(
            compute_linked_sheet_means(warehouse, links, run, only_town)
        )
        parsed = materialize_for_joins(select_best_sheets(sheets, limits))
        evaluated_links = evaluate_links(links, parsed, limits)
        selected_links, (skipped, skipped_count) = run_concurrently(
            warehouse.spark,
            lambda: materialize_for_joins(
                policy.choose(evaluated_links.filter("rows_loaded > 0"), limits)
            ),
            lambda: write_with_count(
                record_skipped, find_skipped_links(evaluated_links, parsed)
            ),
        )
        (_, summary), *_ = run_concurrently(
            warehouse.spark,
            lambda: write_and_summarize(
                warehouse,
                PRICES,
                write_staging,
                build_price_batch(selected_links, parsed),
            ),
            lambda: warehouse.replace(
                FEED_LOADS, summarize_feed_loads(feeds, selected_links, limits)
            ),
            report_exclusions,
        )
    message = (
        "%d links, cutoff %s, %d rows staged, %d links skipped that gave no prices"
    )
    log.info(
        message, metrics["links"] or 0, metrics["cutoff"], summary.rows, skipped_count
    )
    return StagingResult(summary, skipped)
