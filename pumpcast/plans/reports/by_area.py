"""Weather aggregates at state, region and national level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import first_matching_label, all_not_null
from pumpcast.functions.dates import year_month
from pumpcast.operators.ranking import top_n_per_key
from pumpcast.plans.star.facts import read_weather_facts, with_region_and_state
from pumpcast.settings import DAYS_BACK
from pumpcast.sources.warehouse import read_table
from pumpcast.tables import LOCATIONS, MEASURES, WEATHER

MEAN_COLUMN_NAMES = {
    "temp_max": "mean_temp_max",
    "temp_min": "mean_temp_min",
    "precip_sum": "mean_precip",
}

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def compute_monthly_rollup(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute monthly means by state, by region and overall.

    Facts are pre-aggregated by location and month. This shrinks the join input and lets locations
    be counted per month without a distinct count.
    """
    totals = [F.sum(name).alias(f"{name}_total") for name in MEASURES]
    counts = [F.count(name).alias(f"{name}_count") for name in MEASURES]
    monthly_totals = facts.groupBy(
        "location_key", F.trunc("date", "month").alias("month")
    ).agg(F.count("*").alias("facts"), *totals, *counts)

    means = [
        F.try_divide(F.sum(f"{name}_total"), F.sum(f"{name}_count")).alias(
            MEAN_COLUMN_NAMES[name]
        )
        for name in MEASURES
    ]
    subtotal_levels = {
        "all": F.grouping("region") == 1,
        "region": F.grouping("state") == 1,
    }
    group_cols = ["month", "region", "state"]
    rollup = (
        with_region_and_state(monthly_totals, locations)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            first_matching_label(subtotal_levels, "state").alias("level"),
            F.count("*").alias("location_count"),
            F.sum("facts").alias("fact_count"),
            *means,
        )
    )
    return rollup.select(
        year_month("month").alias("year_month"),
        "level",
        "region",
        "state",
        "location_count",
        "fact_count",
        *MEAN_COLUMN_NAMES.values(),
    )


def find_wettest_days(
    facts: DataFrame, locations: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the wettest location-days per state and year, breaking ties by earliest date."""
    rainfall = with_region_and_state(facts, locations).filter(
        all_not_null("state", "precip_sum")
    )
    order = [F.desc("precip_sum"), "date", "location_key"]
    with_year = rainfall.withColumn("year", F.year("date"))
    ranked = top_n_per_key(with_year, ["state", "year"], order, limit)
    return ranked.select(
        "state", "year", "rank_no", "date", "location_key", "precip_sum"
    )


def estimate_measure_quantiles(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate quantiles of each measure by state and month, using mergeable sketches."""
    summaries = [
        F.struct(
            F.count(name).alias("value_count"),
            F.percentile_approx(
                name, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("at"),
        ).alias(name)
        for name in MEASURES
    ]
    return (
        with_region_and_state(facts, locations)
        .groupBy("state", F.trunc("date", "month").alias("month"))
        .agg(*summaries)
        .unpivot(["state", "month"], list(MEASURES), "measure", "summary")
        .filter("summary.value_count > 0")
        .select(
            "state",
            year_month("month").alias("year_month"),
            "measure",
            "summary.value_count",
            *[
                F.get("summary.at", index).alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def estimate_reporting_locations(
    bronze: DataFrame, days_back: int = DAYS_BACK
) -> DataFrame:
    """Return each date's row count and approximate daily and trailing-window location counts.

    Each date is aggregated into one HyperLogLog sketch, which is then exploded to every date whose
    window includes it. Bronze is therefore scanned once, and neither deduplicated nor shuffled.
    """
    daily_sketches = (
        bronze.filter(all_not_null(*WEATHER.keys))
        .groupBy("date")
        .agg(
            F.count("*").alias("rows"),
            # Hash the key first, because HLL sketches ignore empty strings.
            F.hll_sketch_agg(F.xxhash64("location_key"), SKETCH_BITS).alias("sketch"),
        )
        .withColumn("locations", F.hll_sketch_estimate("sketch"))
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days_back)))
    )
    window_counts = exploded.groupBy(F.date_add("date", "age").alias("date")).agg(
        F.expr("max(rows) FILTER (WHERE age = 0)").alias("row_count"),
        F.expr("max(locations) FILTER (WHERE age = 0)").alias("day_locations"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("window_locations"),
    )
    return window_counts.filter(all_not_null("row_count"))


def monthly_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly weather by state, with regional subtotals and an overall total."""
    locations = read_table(spark, data_dir, LOCATIONS)
    return compute_monthly_rollup(read_weather_facts(spark, data_dir), locations)


def wettest_days_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten wettest location-days per state and year."""
    locations = read_table(spark, data_dir, LOCATIONS)
    return find_wettest_days(read_weather_facts(spark, data_dir), locations)


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p05, p50 and p95 of each measure by state and month."""
    locations = read_table(spark, data_dir, LOCATIONS)
    return estimate_measure_quantiles(read_weather_facts(spark, data_dir), locations)


def approx_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate count of reporting locations for each day and its trailing window."""
    return estimate_reporting_locations(read_table(spark, data_dir, WEATHER))
