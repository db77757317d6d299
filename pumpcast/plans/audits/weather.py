"""Freshness, completeness, validity and revision audits for the loaded weather data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_not_null
from pumpcast.operators.checks import find_rule_violations
from pumpcast.operators.history import build_version_history
from pumpcast.operators.series import find_gaps
from pumpcast.plans.star.facts import read_weather_facts
from pumpcast.plans.weather.requests import get_geocoded_keys
from pumpcast.settings import DAYS_BACK, DEFAULT_RUN_DAY
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import read_table
from pumpcast.tables import LOCATIONS, MEASURES, WEATHER


def compute_freshness(
    bronze_df: DataFrame, locations_df: DataFrame, run_day: date, days_back: int
) -> DataFrame:
    """Compute the data lag and the days missing from the load window for each geocoded key."""
    in_window = F.col("date").between(run_day - timedelta(days_back), run_day)
    load_stats_df = bronze_df.groupBy("location_key").agg(
        F.count("*").alias("bronze_rows"),
        F.max("date").alias("last_date"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_distinct(F.when(in_window, F.col("date"))).alias("covered_days"),
    )
    return (
        get_geocoded_keys(locations_df)
        .join(load_stats_df, "location_key", "left")
        .fillna(0, ["bronze_rows", "covered_days"])
        .withColumn("days_behind", F.datediff(F.lit(run_day), "last_date"))
        .withColumn("missing_days", (days_back + 1 - F.col("covered_days")).cast("int"))
        .drop("covered_days")
    )


def find_coverage_gaps(bronze_df: DataFrame, window_start: date) -> DataFrame:
    """Find date gaps in each location's history.

    The daily load does not fill dates before `window_start`, so those need a backfill.
    """
    return find_gaps(
        bronze_df.filter(all_not_null(*WEATHER.keys)), ["location_key"], "date"
    ).withColumns(
        {
            "gap_days": F.datediff("gap_end", "gap_start") + 1,
            "needs_backfill": F.col("gap_start") < window_start,
        }
    )


def find_quality_violations(facts_df: DataFrame) -> DataFrame:
    """Return one row per fact and violated validity or completeness `rule`."""
    rules = {
        "missing_measure": ~all_not_null(*MEASURES),
        "min_above_max": F.col("temp_min") > F.col("temp_max"),
        "negative_rain": F.col("precip_sum") < 0,
    }
    return find_rule_violations(facts_df, rules).select(
        *WEATHER.keys, "rule", *MEASURES
    )


def weather_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Report weather data freshness for every geocoded location as of the run day."""
    bronze_df = read_table(spark, data_dir, WEATHER)
    locations_df = read_table(spark, data_dir, LOCATIONS)
    return compute_freshness(bronze_df, locations_df, run_day, days_back)


def weather_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Report date ranges with no weather data and flag those that need a backfill."""
    return find_coverage_gaps(
        read_table(spark, data_dir, WEATHER), run_day - timedelta(days_back)
    )


def implausible_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report facts with missing or impossible values. Superseded versions are not checked."""
    return find_quality_violations(read_weather_facts(spark, data_dir))


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each day's weather, with a validity interval per version."""
    bronze_df = read_table(spark, data_dir, WEATHER).filter(
        all_not_null(*WEATHER.keys, "ingested_at")
    )
    return build_version_history(
        bronze_df, WEATHER.keys, "ingested_at", MEASURES, Scratch(spark)
    )
