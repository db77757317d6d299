"""Identify the new workbooks on each price feed's listing page."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.links import workbook_links
from pumpcast.functions.statuses import request_succeeded
from pumpcast.operators.joins import salted_join
from pumpcast.plans.landing import get_latest_responses
from pumpcast.plans.prices.bookmarks import with_bookmark
from pumpcast.plans.prices.limits import (
    DAILY_LIMITS,
    LINK_LIMIT,
    NO_LIMITS,
    Limits,
    exceeds_limit,
    materialize_within_limits,
)
from pumpcast.settings import (
    DEFAULT_RUN_DAY,
    LOOKBACK_WEEKS,
    SITE_ORIGIN,
    scheduled_time,
)
from pumpcast.sources.warehouse import read_table, read_with_runs
from pumpcast.tables import INGESTION_STATE, LISTING_PAGES, PRICE_FEEDS


@dataclass(frozen=True)
class PriceRunConfig:
    """Parameters for one run of the price jobs. `day_first` disambiguates dates like `06/01/2024`."""

    run_day: date = DEFAULT_RUN_DAY
    lookback_weeks: int = LOOKBACK_WEEKS
    site_origin: str = SITE_ORIGIN
    day_first: bool = False
    started_at: datetime | None = None
    limits: Limits = NO_LIMITS

    @property
    def run_time(self) -> datetime:
        """The timestamp recorded on bookmarks and downloads."""
        return self.started_at or scheduled_time(self.run_day)

    @property
    def first_cutoff(self) -> date:
        """The initial cutoff date for a feed that has no bookmark."""
        return self.run_day - timedelta(weeks=self.lookback_weeks)


def page_links(site_origin: str) -> Column:
    """Extract the workbook links from a listing page row, or null if the fetch failed."""
    return workbook_links(F.when(request_succeeded(), F.col("html")), site_origin)


def link_count() -> Column:
    """Return the size of the `links` array, or 0 for a failed or missing page."""
    return F.coalesce(F.array_size("links"), F.lit(0)).cast("bigint")


def with_cutoff(feeds: DataFrame, state: DataFrame, run: PriceRunConfig) -> DataFrame:
    """Add each feed's bookmark, and the `cutoff` after which a workbook's week counts as new."""
    cutoff = F.coalesce("last_loaded_date", F.lit(run.first_cutoff))
    return with_bookmark(feeds, state).withColumn("cutoff", cutoff)


def with_links(feeds: DataFrame, pages: DataFrame, site_origin: str) -> DataFrame:
    """Add `links` and `link_count` from the latest snapshot of each feed's page in the `pages` log.

    If that fetch failed, the feed gets no links: falling back to an older page could hide new
    workbooks. Only the latest snapshots' HTML is read, once per page even if feeds share it.
    """
    snapshots = get_latest_responses(
        pages, "page_id", feeds.select(F.col("page_url").alias("url"))
    )
    latest_links = snapshots.select(
        F.col("url").alias("page_url"), page_links(site_origin).alias("links")
    )
    feeds_with_links = salted_join(
        feeds, latest_links, ["page_url"], "left", packed=True
    )
    return feeds_with_links.withColumn("link_count", link_count())


def new_links(cutoff: Column) -> Column:
    """Filter `links` to weeks ending after the cutoff. Links with no `week_end` are always new."""
    return F.filter(
        "links", lambda link: F.isnull(link.week_end) | (link.week_end > cutoff)
    )


def discover_workbook_links(
    spark: SparkSession, data_dir: str, *, site_origin: str = SITE_ORIGIN
) -> DataFrame:
    """Return each listing page's workbook links as deduplicated absolute URLs, in page order."""
    pages = read_table(spark, data_dir, LISTING_PAGES)
    return pages.select("page_id", F.inline(page_links(site_origin)))


def resolve_feed_cutoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    lookback_weeks: int = LOOKBACK_WEEKS,
) -> DataFrame:
    """Return each feed's bookmark and the cutoff date after which its workbooks count as new."""
    run = PriceRunConfig(run_day, lookback_weeks)
    feeds = read_table(spark, data_dir, PRICE_FEEDS)
    feeds = with_cutoff(feeds, read_table(spark, data_dir, INGESTION_STATE), run)
    return feeds.select("entity", "source", "last_loaded_date", "cutoff")


def select_new_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    lookback_weeks: int = LOOKBACK_WEEKS,
    site_origin: str = SITE_ORIGIN,
    limits: Limits = DAILY_LIMITS,
) -> DataFrame:
    """Return the links to download for each feed: those that are new and within the link limit."""
    run = PriceRunConfig(run_day, lookback_weeks)
    feeds = read_table(spark, data_dir, PRICE_FEEDS)
    feeds = with_links(
        feeds, read_with_runs(spark, data_dir, LISTING_PAGES), site_origin
    )
    feeds = with_cutoff(feeds, read_table(spark, data_dir, INGESTION_STATE), run)
    links = feeds.select("entity", F.inline(new_links(F.col("cutoff"))), "cutoff")
    return materialize_within_limits(
        links, F.when(exceeds_limit("link_pos", limits.links), LINK_LIMIT), "new links"
    )
