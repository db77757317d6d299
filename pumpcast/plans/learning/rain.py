"""Predict next-day rain probability from each location's recent weather and seasonality."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_not_null
from pumpcast.functions.dates import year_angle
from pumpcast.operators.series import day_range_window, date_ordered_window
from pumpcast.plans.learning import linear
from pumpcast.plans.star.facts import WET_DAY_MM, read_weather_facts
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse

MODEL = "rain_next_day"
FEATURES = (
    "was_wet",
    "last_rain",
    "wet_share_3d",
    "wet_share_ever",
    "season_cos",
    "season_sin",
)


def build_rain_examples(facts_df: DataFrame) -> DataFrame:
    """Build one example per day that has precipitation data for both it and the previous day.

    Features use only past observations to avoid target leakage.
    """
    partition_keys = ["location_key"]
    window = date_ordered_window(partition_keys)
    is_wet = (F.col("precip_sum") >= WET_DAY_MM).cast("double")
    angle = year_angle("date")
    examples_df = facts_df.filter(all_not_null("precip_sum")).select(
        "location_key",
        "date",
        is_wet.alias("label"),
        F.datediff("date", F.lag("date").over(window)).alias("days_since_last"),
        F.lag(is_wet).over(window).alias("was_wet"),
        F.log1p(F.greatest(F.lag("precip_sum").over(window), F.lit(0.0))).alias(
            "last_rain"
        ),
        F.avg(is_wet)
        .over(day_range_window(partition_keys, -3, -1))
        .alias("wet_share_3d"),
        F.avg(is_wet)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("wet_share_ever"),
        F.cos(angle).alias("season_cos"),
        F.sin(angle).alias("season_sin"),
    )
    return examples_df.filter("days_since_last = 1").drop("days_since_last")


def train_rain_model(warehouse: Warehouse, train_df: DataFrame) -> float | None:
    """Fit and store a logistic regression, and return the training set's fraction of wet days.

    Falls back to an intercept-only model unless both wet and dry examples are present.
    """
    wet_count, dry_count = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    weights = {linear.INTERCEPT: math.log((wet_count + 1) / (dry_count + 1))}
    if wet_count and dry_count:
        estimator = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
        weights = linear.fit_weights(estimator, train_df, FEATURES)
    linear.store_weights(warehouse, MODEL, weights)
    return wet_count / (wet_count + dry_count) if wet_count + dry_count else None


def score_rain(warehouse: Warehouse, examples_df: DataFrame) -> DataFrame:
    """Add a rain `probability` column using the stored model."""
    odds_against = F.exp(-linear.linear_score(warehouse, MODEL))
    return examples_df.withColumn("probability", 1 / (1 + odds_against))


def rain_next_day(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_from: date = linear.HOLDOUT_START_DATE,
    target: str | None = None,
) -> DataFrame:
    """Train on the days before `holdout_from` and score the holdout days.

    Reports the MSE (Brier score) of the model and of a baseline that always predicts the base rate.
    """
    warehouse = Warehouse(spark, target)
    examples_df = Scratch(spark).save(
        build_rain_examples(read_weather_facts(spark, data_dir))
    )
    base_rate = train_rain_model(
        warehouse, examples_df.filter(F.col("date") < holdout_from)
    )
    scored_df = score_rain(warehouse, examples_df.filter(F.col("date") >= holdout_from))

    label = F.col("label")
    mse_exprs = [
        F.avg((prediction - label) ** 2)
        for prediction in (F.col("probability"), F.lit(base_rate))
    ]
    linear.report_errors(warehouse, MODEL, scored_df, *mse_exprs)
    return scored_df.select(
        "location_key", "date", (label == 1).alias("rained"), "probability"
    )
