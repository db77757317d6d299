"""Deduplicate bronze to the latest record per key, as the input for models and reports."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_not_null
from pumpcast.operators.casting import cast_to_schema
from pumpcast.operators.ranges import reduce_by_key_range
from pumpcast.operators.ranking import greatest_per_key, latest_per_key
from pumpcast.sources.warehouse import read_table
from pumpcast.tables import MEASURES, PRICES, WEATHER

# Keep the most recently ingested row. The other columns break ties, so results are deterministic.
FACT_DEDUP_ORDER = ("ingested_at", *MEASURES)
SILVER_DEDUP_ORDER = (*FACT_DEDUP_ORDER, "latitude", "longitude", "source")

# Minimum rainfall for a wet day. Days below this threshold are dry.
WET_DAY_MM = 1.0


def build_silver_weather(bronze: DataFrame) -> DataFrame:
    """Cast and deduplicate to one whole row per day and location. Keep null keys for the checks."""
    return greatest_per_key(
        cast_to_schema(bronze, WEATHER.columns), WEATHER.keys, SILVER_DEDUP_ORDER
    )


def build_silver_weather_by_range(
    bronze: DataFrame, partition_col: Column | None = None
) -> DataFrame:
    """Build silver weather with `reduce_by_key_range`, for full scans of a stored bronze table."""
    deduplicate = partial(greatest_per_key, columns=SILVER_DEDUP_ORDER)
    return reduce_by_key_range(
        cast_to_schema(bronze, WEATHER.columns),
        WEATHER.sort_by,
        deduplicate,
        partition_col,
    )


def silver_weather_query() -> str:
    """Return `build_silver_weather` as a Spark SQL query on the bronze table, for a stored view."""
    keys = ", ".join(WEATHER.keys)
    dedup_order = ", ".join(SILVER_DEDUP_ORDER)
    columns = [
        name if name in WEATHER.keys else f"best.{name}" for name in WEATHER.columns
    ]
    dedup_query = f"SELECT {keys}, max(struct({dedup_order})) AS best FROM {WEATHER.name} GROUP BY {keys}"
    return f"SELECT {', '.join(columns)} FROM ({dedup_query})"


def weather_facts(bronze: DataFrame) -> DataFrame:
    """Return the latest measures and ingestion time per day and location, excluding null keys."""
    non_null_key_rows = bronze.filter(all_not_null(*WEATHER.keys)).select(
        *WEATHER.keys, *FACT_DEDUP_ORDER
    )
    return latest_per_key(non_null_key_rows, WEATHER.keys, FACT_DEDUP_ORDER)


def build_price_facts(bronze: DataFrame) -> DataFrame:
    """Return the latest price per non-null date, location and product. Null prices are tombstones."""
    non_null_key_rows = bronze.filter(all_not_null(*PRICES.keys))
    latest = latest_per_key(non_null_key_rows, PRICES.keys, ["ingested_at", "price"])
    return latest.filter(all_not_null("price")).select(*PRICES.keys, "price")


def with_region_and_state(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add `region` and `state`, taking the greatest pair per location to avoid join fan-out."""
    areas = locations.groupBy("location_key").agg(
        F.max(F.struct("region", "state")).alias("area")
    )
    return df.join(areas.select("location_key", "area.*"), "location_key", "left")


def read_weather_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read weather facts from the bronze table in `data_dir`."""
    return weather_facts(read_table(spark, data_dir, WEATHER))


def read_price_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read price facts from the bronze table in `data_dir`."""
    return build_price_facts(read_table(spark, data_dir, PRICES))
