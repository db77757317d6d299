"""Build the star schema: silver weather as a view, and the gold dimensions and facts as tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.dates import DAYS_PER_WEEK, year_month
from pumpcast.operators.series import day_range_window
from pumpcast.plans.star.facts import (
    build_price_facts,
    build_silver_weather_by_range,
    build_silver_weather,
    silver_weather_query,
)
from pumpcast.plans.upserts import stage_and_merge
from pumpcast.session import run_concurrently
from pumpcast.sources.views import register_views, store_view
from pumpcast.sources.warehouse import Warehouse, read_table
from pumpcast.tables import LOCATIONS, MEASURES, PRICES, WEATHER, WEATHER_STAGING, Table

SILVER_WEATHER = Table(
    "silver_weather_daily", WEATHER.columns, WEATHER.keys, month_of="date"
)

DIM_LOCATION = Table("gold_dim_location", LOCATIONS.columns, LOCATIONS.keys)

DIM_DATE = Table(
    "gold_dim_date",
    {
        "date_day": "date",
        "year": "bigint",
        "month": "bigint",
        "day": "bigint",
        "year_month": "string",
    },
    keys=("date_day",),
)

FCT_WEATHER = Table(
    "gold_fct_weather_daily",
    {"date_day": "date", "location_key": "string", **dict.fromkeys(MEASURES, "double")},
    keys=("date_day", "location_key"),
    month_of="date_day",
)

FCT_PRICES = Table(
    "gold_fct_prices_weekly",
    {
        "date_day": "date",
        "location_key": "string",
        "product": "string",
        "price": "double",
        "previous_price": "double",
        "price_ratio": "double",
    },
    keys=("date_day", "location_key", "product"),
    month_of="date_day",
)


def build_date_dimension(weather: DataFrame) -> DataFrame:
    """Build one row per distinct `date`. Accepts bronze or silver, as deduplication drops no date."""
    dates = weather.select(F.col("date").alias("date_day")).distinct()
    return dates.select(
        "date_day",
        F.year("date_day").cast("bigint").alias("year"),
        F.month("date_day").cast("bigint").alias("month"),
        F.dayofmonth("date_day").cast("bigint").alias("day"),
        year_month("date_day").alias("year_month"),
    )


def build_weather_fact_table(silver: DataFrame) -> DataFrame:
    """Select the measures per day and location, keeping locations missing from the dimension."""
    return silver.select(F.col("date").alias("date_day"), "location_key", *MEASURES)


def build_price_fact_table(prices: DataFrame) -> DataFrame:
    """Add the price from exactly a week earlier and the ratio to it, or nulls if there is none."""
    previous_week_window = day_range_window(
        ["location_key", "product"], -DAYS_PER_WEEK, -DAYS_PER_WEEK
    )
    return (
        prices.withColumn("previous_price", F.max("price").over(previous_week_window))
        .withColumn("price_ratio", F.try_divide("price", "previous_price"))
        .withColumnRenamed("date", "date_day")
    )


def publish_silver(warehouse: Warehouse) -> DataFrame:
    """Publish silver weather as a named, non-materialized view and return its current rows.

    The view is recomputed from bronze on every read. Other sessions use `register_star_views`.
    """
    store_view(warehouse, SILVER_WEATHER.name, silver_weather_query())
    register_views(warehouse, [WEATHER])
    return build_silver_weather(warehouse.read(WEATHER))


def register_star_views(
    spark: SparkSession, root: str, upstream: str | None = None
) -> None:
    """Register a warehouse's bronze weather, silver view and gold tables as views in a session."""
    warehouse = Warehouse(spark, root, upstream)
    existing_tables = filter(
        warehouse.holds, (DIM_LOCATION, DIM_DATE, FCT_WEATHER, FCT_PRICES)
    )
    register_views(warehouse, [WEATHER, *existing_tables])


def store_weather_fact(warehouse: Warehouse) -> DataFrame:
    """Overwrite the weather fact table. One shuffle both deduplicates and clusters by partition."""
    silver = build_silver_weather_by_range(
        warehouse.read(WEATHER), warehouse.part_of(WEATHER)
    )
    return warehouse.replace(
        FCT_WEATHER, build_weather_fact_table(silver), is_clustered=True
    )


def build_star(warehouse: Warehouse) -> None:
    """Publish the silver view, and overwrite both dimensions and the weather fact table."""
    bronze = warehouse.read(WEATHER)
    run_concurrently(
        warehouse.spark,
        lambda: publish_silver(warehouse),
        lambda: store_weather_fact(warehouse),
        lambda: warehouse.replace(DIM_DATE, build_date_dimension(bronze)),
        lambda: warehouse.replace(DIM_LOCATION, warehouse.read(LOCATIONS)),
    )


def refresh_star(warehouse: Warehouse, parts: Collection[int]) -> None:
    """Incrementally refresh an existing star schema from the changed bronze weather partitions.

    Other fact table partitions are neither read nor written. The result matches a full rebuild,
    because a row's partition is derived from its key and a merge never deletes rows.
    """
    changed_bronze = warehouse.read(WEATHER, parts)
    dates = (
        warehouse.read(DIM_DATE)
        .unionByName(build_date_dimension(changed_bronze))
        .distinct()
    )
    run_concurrently(
        warehouse.spark,
        lambda: publish_silver(warehouse),
        lambda: warehouse.replace_parts(
            FCT_WEATHER, build_weather_fact_table(build_silver_weather(changed_bronze))
        ),
        lambda: warehouse.rewrite(DIM_DATE, dates),
    )


def silver_weather_daily(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish and return silver weather: the most recently ingested row per day and location."""
    return publish_silver(Warehouse(spark, target, upstream=data_dir))


def gold_dim_location(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the location dimension without cleaning it, so the checks can detect bad data."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    return warehouse.replace(DIM_LOCATION, warehouse.read(LOCATIONS))


def gold_dim_date(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the date dimension from the dates that have weather data. Gaps are not filled."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    return warehouse.replace(DIM_DATE, build_date_dimension(warehouse.read(WEATHER)))


def gold_fct_weather_daily(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the daily weather fact table from silver weather."""
    return store_weather_fact(Warehouse(spark, target, upstream=data_dir))


def gold_fct_prices_weekly(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the weekly price fact table, including week-over-week price ratios."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    return warehouse.replace(
        FCT_PRICES, build_price_fact_table(build_price_facts(warehouse.read(PRICES)))
    )


def refresh_fact_incrementally(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge staged weather from `data_dir`, refresh affected partitions and return the fact table.

    If the target has no star schema yet, it is first built from the pre-merge bronze table.
    """
    warehouse = Warehouse(spark, target, upstream=data_dir)
    if not (warehouse.holds(FCT_WEATHER) and warehouse.holds(DIM_DATE)):
        build_star(warehouse)
    batch = read_table(spark, data_dir, WEATHER_STAGING)
    summary = stage_and_merge(warehouse, WEATHER, WEATHER_STAGING, batch)
    refresh_star(warehouse, summary.parts)
    return warehouse.read(FCT_WEATHER)
