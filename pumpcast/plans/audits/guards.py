"""Pre-run checks that each load has input to process."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.errors import RunRefused
from pumpcast.plans.prices.feeds import with_links
from pumpcast.plans.weather.requests import filter_geocoded_locations
from pumpcast.settings import SITE_ORIGIN
from pumpcast.sources.warehouse import read_table, read_with_runs
from pumpcast.tables import LISTING_PAGES, LOCATIONS, PRICE_FEEDS


def guard_report(
    locations: DataFrame, feeds: DataFrame, pages: DataFrame, site_origin: str
) -> DataFrame:
    """Count the inputs `found` per load: geocoded rows for weather, links for each price feed."""
    weather_counts = filter_geocoded_locations(locations).selectExpr(
        "'weather' AS job", "'all' AS entity", "count(*) AS found"
    )
    price_counts = with_links(feeds, pages, site_origin).selectExpr(
        "'prices' AS job", "entity", "link_count AS found"
    )
    return weather_counts.unionByName(price_counts).withColumn(
        "passed", F.col("found") > 0
    )


def enforce_guards(report: DataFrame) -> None:
    """Raise `RunRefused` for the first load that has no input."""
    first_failure = report.filter("NOT passed").orderBy("job", "entity").first()
    if first_failure is not None:
        raise RunRefused(
            f"the {first_failure.job} load for {first_failure.entity} has nothing to work on"
        )


def run_guards(
    spark: SparkSession,
    data_dir: str,
    *,
    site_origin: str = SITE_ORIGIN,
    strict: bool = False,
) -> DataFrame:
    """Run all guards and return the report. With `strict`, any failure raises `RunRefused`."""
    report = guard_report(
        read_table(spark, data_dir, LOCATIONS),
        read_table(spark, data_dir, PRICE_FEEDS),
        read_with_runs(spark, data_dir, LISTING_PAGES),
        site_origin,
    )
    if strict:
        enforce_guards(report)
    return report
