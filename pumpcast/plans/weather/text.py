"""Cast raw text weather rows to the weather schema and load them into bronze."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.operators.casting import try_cast_to_schema
from pumpcast.operators.checks import require_empty
from pumpcast.plans.star.models import publish_silver
from pumpcast.plans.upserts import append_rows
from pumpcast.session import run_concurrently
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse, read_table
from pumpcast.tables import WEATHER, WEATHER_TEXT, Table

log = logging.getLogger(__name__)

TYPED_WEATHER = Table("weather_typed_load", {"row_id": "bigint", **WEATHER.columns})
REJECTED_TEXT = Table(
    "quarantine_weather_text", {**WEATHER_TEXT.columns, "bad_columns": "string"}
)


class TextLoadSummary(NamedTuple):
    """Counts of the rows that a load read, quarantined and added to bronze."""

    read: int
    rejected: int
    added: int


def type_weather_text(
    warehouse: Warehouse, raw_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Write the rows that cast cleanly, and quarantine the rest with their original text.

    Returns all rows after casting, with `bad_columns` listing the columns that failed to cast and
    became null. With `strict`, any cast failure fails the job before either table is written.
    """
    is_invalid = F.isnotnull("bad_columns")
    typed_df = try_cast_to_schema(
        raw_df.withColumn("text", F.struct("*")), WEATHER.columns
    )
    typed_df = Scratch(warehouse.spark).save(
        typed_df.withColumn("text", F.when(is_invalid, F.col("text")))
    )
    invalid_df = typed_df.filter(is_invalid).select("text.*", "bad_columns")
    if strict:
        require_empty(invalid_df, "a weather value does not fit its type")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(TYPED_WEATHER, typed_df.filter(~is_invalid)),
        lambda: warehouse.replace(REJECTED_TEXT, invalid_df),
    )
    return typed_df.drop("text")


def load_weather_text(
    warehouse: Warehouse, raw_df: DataFrame, strict: bool = False
) -> TextLoadSummary:
    """Cast the rows and append the valid ones to bronze, skipping exact duplicates.

    Unlike a merge, this overwrites nothing. Each row keeps its own `ingested_at` and silver picks
    the latest, so an old file never replaces newer data. The load is idempotent.
    """
    typed_df = type_weather_text(warehouse, raw_df, strict)
    valid_df = warehouse.read(TYPED_WEATHER).select(*WEATHER.columns)
    warehouse.finish_rewrite(WEATHER)
    existing_df = warehouse.read(WEATHER, warehouse.parts_of(WEATHER, valid_df))
    with Scratch(warehouse.spark) as scratch:
        new_df = scratch.save(valid_df.distinct().subtract(existing_df.distinct()))
        added_count = append_rows(warehouse, WEATHER, new_df)
    warehouse.take_over(WEATHER)
    summary = TextLoadSummary(
        *typed_df.agg(F.count("*"), F.count("bad_columns")).first(), added_count
    )
    log.info("weather text: %d rows read, %d rejected, %d added", *summary)
    return summary


def ingest_weather_text(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Load the text rows in `data_dir` into bronze and return the updated silver weather data."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    load_weather_text(warehouse, read_table(spark, data_dir, WEATHER_TEXT), strict)
    return publish_silver(warehouse)


def cast_weather_text(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Cast the text rows in `data_dir` to the weather schema, quarantining those that fail."""
    raw_df = read_table(spark, data_dir, WEATHER_TEXT)
    return type_weather_text(Warehouse(spark, target), raw_df, strict)
