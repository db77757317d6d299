"""Detect gold fact rows that are stale relative to the silver view, which key checks cannot catch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_of, first_matching_label, all_not_null
from pumpcast.operators.joins import shuffle_unless_small
from pumpcast.plans.star.models import (
    FCT_WEATHER,
    SILVER_WEATHER,
    register_star_views,
    publish_silver,
    store_weather_fact,
)
from pumpcast.plans.upserts import stage_and_merge
from pumpcast.session import clone_session
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse, read_table
from pumpcast.tables import MEASURES, WEATHER, WEATHER_STAGING


def find_stale_gold_rows(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Return silver rows that are missing or outdated in the fact table, matching keys null-safely."""
    gold_aliases = {name: f"gold_{name}" for name in MEASURES}
    gold = fact.select(
        F.col("date_day").alias("date"),
        "location_key",
        F.lit(True).alias("is_in_gold"),
        *[F.col(name).alias(alias) for name, alias in gold_aliases.items()],
    )
    problem_conditions = {
        "missing": F.isnull("is_in_gold"),
        "outdated": ~all_of(
            F.equal_null(*column_pair) for column_pair in gold_aliases.items()
        ),
    }
    return (
        _join_with_gold(silver, gold)
        .withColumn("problem", first_matching_label(problem_conditions))
        .filter(all_not_null("problem"))
        .select(
            *WEATHER.keys, "problem", *MEASURES, "ingested_at", *gold_aliases.values()
        )
    )


def _join_with_gold(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Left join to gold, using a null-safe join only for null keys to avoid reshuffling silver."""
    keys = list(WEATHER.keys)
    keys_not_null = all_not_null(*keys)
    key_struct = F.struct(*keys)
    non_null_key_rows = silver.filter(keys_not_null).join(
        shuffle_unless_small(gold), keys, "left"
    )
    null_key_gold = shuffle_unless_small(
        gold.filter(~keys_not_null).withColumn("key", key_struct).drop(*keys)
    )
    null_key_rows = (
        silver.filter(~keys_not_null)
        .withColumn("key", key_struct)
        .join(null_key_gold, "key", "left")
    )
    return non_null_key_rows.unionByName(null_key_rows.drop("key"))


def compare_published_models(spark: SparkSession, root: str) -> DataFrame:
    """Run `find_stale_gold_rows` on a warehouse's published models without modifying it."""
    Warehouse(spark, root).require(WEATHER, FCT_WEATHER)
    register_star_views(spark, root)
    return find_stale_gold_rows(
        spark.table(SILVER_WEATHER.name), spark.table(FCT_WEATHER.name)
    )


def stale_gold_rows(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Return the rows left stale by merging into bronze without rebuilding gold.

    Publishes silver and the fact table, then merges the staged batch from `data_dir` into bronze.
    The two models are compared in a new session that is given only the warehouse path.
    """
    warehouse = Warehouse(spark, target, upstream=data_dir)
    warehouse.take_over(WEATHER)
    publish_silver(warehouse)
    store_weather_fact(warehouse)
    batch = read_table(spark, data_dir, WEATHER_STAGING)
    stage_and_merge(warehouse, WEATHER, WEATHER_STAGING, batch)
    return Scratch(spark).save(
        compare_published_models(clone_session(spark), str(warehouse.root))
    )
