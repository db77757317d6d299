"""Key uniqueness and referential integrity audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_not_null
from pumpcast.operators.checks import find_orphan_rows
from pumpcast.operators.joins import union_all
from pumpcast.sources.warehouse import read_table
from pumpcast.tables import (
    LOCATIONS,
    PRICES,
    PRICES_STAGING,
    WEATHER,
    WEATHER_STAGING,
    Table,
)

KEYED_TABLES = (LOCATIONS, WEATHER, WEATHER_STAGING, PRICES, PRICES_STAGING)


def report_duplicate_keys(table: Table, df: DataFrame) -> DataFrame:
    """Return a table's duplicate keys with their total and distinct row counts."""
    versions = df.filter(all_not_null(*table.keys)).groupBy(*table.columns).count()
    return (
        versions.groupBy(*table.keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter("row_count > 1")
        .withColumn("table_name", F.lit(table.name))
    )


def find_orphan_locations(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Return weather location keys missing from `locations`, with day counts and date ranges."""
    location_days = weather.select(*WEATHER.keys).distinct()
    location_stats = location_days.groupBy("location_key").agg(
        F.count("*").alias("fact_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return find_orphan_rows(location_stats, locations, "location_key")


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the bronze and staging tables, which can make a merge ambiguous."""
    duplicates = union_all(
        report_duplicate_keys(table, read_table(spark, data_dir, table))
        for table in KEYED_TABLES
    )
    return duplicates.select("table_name", *PRICES.keys, "row_count", "version_count")


def orphan_weather_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that violate referential integrity between the weather fact and locations."""
    return find_orphan_locations(
        read_table(spark, data_dir, WEATHER), read_table(spark, data_dir, LOCATIONS)
    )
