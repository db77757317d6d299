"""Per-location weather time series reports.

All reports read the deduplicated facts, which have one row per location and day. Repeated loads
of a location therefore do not skew the window partitions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_not_null
from pumpcast.operators.series import (
    day_range_window,
    fill_missing_days,
    group_by_consecutive_days,
)
from pumpcast.plans.star.facts import WET_DAY_MM, read_weather_facts
from pumpcast.tables import MEASURES

LOCATION_KEY = ["location_key"]


def compute_rolling_weather(facts: DataFrame, days: int) -> DataFrame:
    """Aggregate rainfall and temperature over the `days` calendar days ending on each row's date."""
    trailing_window = day_range_window(LOCATION_KEY, 1 - days, 0)
    return facts.select(
        "location_key",
        "date",
        F.count("*").over(trailing_window).alias("day_count"),
        F.sum("precip_sum").over(trailing_window).alias("precip_total"),
        F.avg("temp_max").over(trailing_window).alias("mean_temp_max"),
        F.min("temp_min").over(trailing_window).alias("lowest_temp"),
    )


def find_dry_spells(facts: DataFrame, min_days: int = 7) -> DataFrame:
    """Find runs of consecutive dry days. A missing day or null rainfall ends a run."""
    spells = group_by_consecutive_days(
        facts.filter(F.col("precip_sum") < WET_DAY_MM), LOCATION_KEY
    ).agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("day_count"),
        F.max("temp_max").alias("peak_temp"),
    )
    return spells.filter(F.col("day_count") >= min_days).drop("run")


def find_anomalies(
    facts: DataFrame, z_threshold: float = 3, min_days: int = 20
) -> DataFrame:
    """Find days whose `temp_max` is a z-score outlier for their location and month of the year."""
    baseline_window = Window.partitionBy("location_key", F.month("date"))
    with_baseline = facts.filter(all_not_null("temp_max")).select(
        "location_key",
        "date",
        "temp_max",
        F.count("*").over(baseline_window).alias("baseline_days"),
        F.avg("temp_max").over(baseline_window).alias("baseline_mean"),
        F.stddev_samp("temp_max").over(baseline_window).alias("baseline_sd"),
    )
    z_score = F.expr("try_divide(temp_max - baseline_mean, baseline_sd)")
    scored = with_baseline.withColumn("z_score", z_score)
    return scored.filter(
        (F.col("baseline_days") >= min_days) & (F.abs("z_score") > z_threshold)
    )


def rolling_weather_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 30-day rainfall and temperature for every location and day."""
    return compute_rolling_weather(read_weather_facts(spark, data_dir), days=30)


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of at least seven days with under 1 mm of daily rain at a location."""
    return find_dry_spells(read_weather_facts(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days whose maximum temperature is over three standard deviations from the baseline."""
    return find_anomalies(read_weather_facts(spark, data_dir))


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-free daily series per location, interpolating temperatures but not rainfall."""
    series = read_weather_facts(spark, data_dir).select(
        "location_key", "date", *MEASURES
    )
    return fill_missing_days(
        series, LOCATION_KEY, interpolated=["temp_max", "temp_min"]
    )
