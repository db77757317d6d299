"""Download the listing pages and any workbooks that are new to at least one feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.functions.charsets import decode_text
from pumpcast.functions.conditions import first_matching_label
from pumpcast.functions.links import extract_links
from pumpcast.functions.statuses import request_failure_conditions, request_succeeded
from pumpcast.plans.landing import read_responses_for_day, land_responses
from pumpcast.plans.prices.downloads import UNREADABLE
from pumpcast.plans.prices.feeds import (
    PriceRunConfig,
    new_links,
    page_links,
    with_cutoff,
    with_links,
)
from pumpcast.plans.prices.limits import exceeds_limit
from pumpcast.plans.prices.staging import SKIPPED_LINKS
from pumpcast.settings import SITE_ORIGIN
from pumpcast.sources.http import Transport, fetch_urls
from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import LISTING_PAGES, PRICE_FILES, Table

# The publisher's site is slow and expects a browser User-Agent.
TIMEOUT_SECONDS = 90
HEADERS = {"User-Agent": "Mozilla/5.0"}

REJECTED_PAGES = Table(
    "quarantine_listing_pages",
    {
        "page_id": "bigint",
        "url": "string",
        "status": "int",
        "error": "string",
        "reason": "string",
    },
    is_log=True,
)


def decode_pages(responses: DataFrame) -> DataFrame:
    """Decode each response's `content` into an `html` column, using its `content_type`."""
    return responses.withColumn(
        "html", decode_text(F.col("content"), F.col("content_type"))
    )


def extract_response_links(
    responses: DataFrame, *keys: str, site_origin: str = SITE_ORIGIN
) -> DataFrame:
    """Extract workbook links from raw listing page responses, keeping the `keys` columns."""
    return decode_pages(responses).select(*keys, F.inline(page_links(site_origin)))


def fetch_prices(
    warehouse: Warehouse,
    feeds: DataFrame,
    state: DataFrame,
    run: PriceRunConfig,
    *,
    transport: Transport = fetch_urls,
) -> DataFrame:
    """Land every feed's page, then each new workbook's bytes or error, and return the downloads.

    Each page or workbook is fetched once, even if feeds share it. Failures are landed too, so the
    load can report them. A same-day rerun retries only failed requests, pages with no links, and
    workbooks that the day's load could not read.
    """

    def fetch_missing(requested: DataFrame, completed: DataFrame) -> DataFrame:
        return transport(
            requested[["url"]].subtract(completed[["url"]]), TIMEOUT_SECONDS, HEADERS
        )

    def read_landed(table: Table) -> DataFrame:
        return read_responses_for_day(warehouse, table, run.run_day)

    feeds = with_cutoff(feeds, state, run)
    # Use each page's earliest cutoff to include every link that is new to any of its feeds.
    earliest_cutoffs = feeds.groupBy("page_url").agg(F.min("cutoff").alias("cutoff"))

    page_urls = feeds.select(F.col("page_url").alias("url")).distinct()
    responses = fetch_missing(
        page_urls, read_landed(LISTING_PAGES).filter(F.isnull(_page_failure_reason()))
    )
    pages = land_responses(
        warehouse, LISTING_PAGES, decode_pages(responses), run.run_time
    )
    rejected_pages = pages.withColumn("reason", _page_failure_reason()).filter(
        "reason IS NOT NULL"
    )
    warehouse.record(REJECTED_PAGES, rejected_pages, str(run.run_day))

    pages_with_links = with_links(
        earliest_cutoffs, read_landed(LISTING_PAGES), run.site_origin
    )
    links = pages_with_links.select(F.inline(new_links(F.col("cutoff"))))
    skipped_links = warehouse.read_log(SKIPPED_LINKS, since=run.run_day)
    unreadable_urls = (
        skipped_links.filter(F.col("reason") == UNREADABLE).select("url").distinct()
    )
    completed_urls = (
        read_landed(PRICE_FILES)
        .filter(request_succeeded())
        .select("url")
        .subtract(unreadable_urls)
    )
    responses = fetch_missing(
        links.filter(~exceeds_limit("link_pos", run.limits.links)), completed_urls
    )
    return land_responses(warehouse, PRICE_FILES, responses, run.run_time)


def _page_failure_reason() -> Column:
    has_no_link = F.isnull(F.get(extract_links(F.col("html")), 0))
    return first_matching_label(
        {**request_failure_conditions(), "no_links": has_no_link}
    )
