"""Reports that compare ethanol and gasoline prices and join prices with weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.dates import DAYS_PER_WEEK, week_end
from pumpcast.functions.products import ETHANOL, GASOLINE
from pumpcast.operators.joins import as_of_join
from pumpcast.operators.median import summarize_with_median
from pumpcast.plans.star.facts import (
    read_price_facts,
    read_weather_facts,
    with_region_and_state,
)
from pumpcast.sources.warehouse import read_table
from pumpcast.tables import LOCATIONS, MEASURES, PRICES, WEATHER

FUELS = {"gasoline": GASOLINE, "ethanol": ETHANOL}


def compute_fuel_price_ratios(prices: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute min, median and max ethanol-to-gasoline price ratios over towns, by state and date."""
    pivoted = (
        prices.filter(F.col("product").isin(*FUELS.values()) & (F.col("price") > 0))
        .groupBy("location_key", "date")
        .agg(
            *[
                F.max(F.when(F.col("product") == product, F.col("price"))).alias(fuel)
                for fuel, product in FUELS.items()
            ]
        )
    )
    ratios = with_region_and_state(pivoted, locations).withColumn(
        "ratio", F.expr("ethanol / gasoline")
    )
    summary = summarize_with_median(ratios, ["state", "date"], "ratio")
    return summary.toDF(
        "state", "date", "location_count", "min_ratio", "median_ratio", "max_ratio"
    )


def join_prices_with_weekly_weather(prices: DataFrame, facts: DataFrame) -> DataFrame:
    """Join each price with its location's weather, aggregated over that date and the prior six days.

    The period spans one or two calendar weeks. Using the week as a join key turns the range join
    into an equi-join, in which each price is compared with at most fourteen fact rows.
    """
    period_start = F.date_sub("date", DAYS_PER_WEEK - 1)
    weeks = F.array_distinct(F.array(week_end(period_start), week_end("date")))
    daily_weather = facts.select(
        F.col("location_key").alias("place"),
        week_end("date").alias("day_week"),
        F.col("date").alias("day"),
        *MEASURES,
    )
    join_condition = F.expr("place = location_key AND day_week = week") & F.col(
        "day"
    ).between(period_start, F.col("date"))
    return (
        prices.withColumn("week", F.explode(weeks))
        .join(daily_weather, join_condition, "left")
        .groupBy(*PRICES.keys, "price")
        .agg(
            F.count("day").alias("weather_days"),
            F.avg("temp_max").alias("mean_temp_max"),
            F.avg("temp_min").alias("mean_temp_min"),
            F.sum("precip_sum").alias("precip_total"),
        )
    )


def join_weather_with_latest_prices(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join each weather fact to each fuel's latest price and its date, with no age limit."""
    fuel_prices = prices.filter(F.col("product").isin(*FUELS.values())).select(
        "location_key",
        "date",
        *[
            F.when(F.col("product") == product, F.col(field)).alias(f"{fuel}_{field}")
            for fuel, product in FUELS.items()
            for field in ("date", "price")
        ],
    )
    return as_of_join(
        facts.select(*WEATHER.keys, *MEASURES), fuel_prices, ["location_key"], "date"
    )


def ethanol_gasoline_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly ethanol-to-gasoline price ratio statistics across the towns of each state."""
    locations = read_table(spark, data_dir, LOCATIONS)
    return compute_fuel_price_ratios(read_price_facts(spark, data_dir), locations)


def weekly_prices_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two feeds at weekly grain: each weekly price with that week's weather."""
    prices = read_price_facts(spark, data_dir)
    facts = read_weather_facts(spark, data_dir)
    return join_prices_with_weekly_weather(prices, facts)


def daily_weather_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two feeds at daily grain: each day's weather with the fuel prices as of that day."""
    prices = read_price_facts(spark, data_dir)
    facts = read_weather_facts(spark, data_dir)
    return join_weather_with_latest_prices(facts, prices)
