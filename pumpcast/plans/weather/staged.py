"""Merge a weather batch staged by another job, or preview the changes it would make."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_of, first_matching_label
from pumpcast.operators import merge
from pumpcast.operators.joins import salted_join
from pumpcast.plans.star.facts import weather_facts
from pumpcast.plans.star.models import publish_silver
from pumpcast.plans.upserts import stage_and_merge
from pumpcast.sources.warehouse import Warehouse, read_table
from pumpcast.tables import MEASURES, WEATHER, WEATHER_STAGING


def preview_merge(bronze_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return each staged row's merge `action`, the measures it would replace and an `older` flag.

    Only the bronze rows within the batch's date range are read and deduplicated.
    """
    merge_keys = list(WEATHER.keys)
    first_day, last_day = batch_df.agg(F.min("date"), F.max("date")).first()
    facts_df = weather_facts(
        bronze_df.filter(F.col("date").between(first_day, last_day))
    )
    old_col_names = {name: f"old_{name}" for name in (*MEASURES, "ingested_at")}
    key_counts_df = batch_df.groupBy(*merge_keys).agg(F.count("*").alias("matches"))
    matched_df = facts_df.withColumnsRenamed(old_col_names).join(
        key_counts_df, merge_keys
    )

    action_conditions = {
        merge.INSERT: F.isnull("matches"),
        merge.AMBIGUOUS: F.col("matches") > 1,
        "unchanged": all_of(
            F.equal_null(name, old_col_names[name]) for name in MEASURES
        ),
    }
    return salted_join(batch_df, matched_df, merge_keys, "left").select(
        *merge_keys,
        first_matching_label(action_conditions, merge.UPDATE).alias("action"),
        F.expr("coalesce(ingested_at < old_ingested_at, false)").alias("older"),
        *MEASURES,
        *[old_col_names[name] for name in MEASURES],
    )


def merge_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert the staged batch in `data_dir` by date and location, and return the bronze table."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    batch_df = read_table(spark, data_dir, WEATHER_STAGING)
    stage_and_merge(warehouse, WEATHER, WEATHER_STAGING, batch_df, strict)
    publish_silver(warehouse)
    return warehouse.read(WEATHER)


def weather_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of the staged batch in `data_dir` and return its change log."""
    return preview_merge(
        read_table(spark, data_dir, WEATHER),
        read_table(spark, data_dir, WEATHER_STAGING),
    )
