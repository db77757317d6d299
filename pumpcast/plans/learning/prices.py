"""Forecast next week's fuel prices. Weekly means are noisy and revert to their recent average."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_not_null
from pumpcast.functions.dates import DAYS_PER_WEEK
from pumpcast.functions.products import ETHANOL, GASOLINE
from pumpcast.operators.series import day_range_window
from pumpcast.plans.learning import linear
from pumpcast.plans.star.facts import read_price_facts
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse

MODEL = "price_next_week"

# Each feature is the trailing average over this many weeks minus the previous week's price.
FEATURE_WEEKS = {"gap_to_3_weeks": 3, "gap_to_8_weeks": 8, "gap_to_26_weeks": 26}


def build_price_examples(prices_df: DataFrame) -> DataFrame:
    """Build one example per fuel price with a prior-week price, labeled with the weekly change."""
    series_keys = ["location_key", "product"]
    previous_week_window = day_range_window(series_keys, -DAYS_PER_WEEK, -DAYS_PER_WEEK)
    previous_price = F.max("price").over(previous_week_window)
    features = {
        name: F.avg("price").over(
            day_range_window(series_keys, -weeks * DAYS_PER_WEEK, -1)
        )
        - previous_price
        for name, weeks in FEATURE_WEEKS.items()
    }
    return (
        prices_df.filter(
            F.col("product").isin(GASOLINE, ETHANOL) & (F.col("price") > 0)
        )
        .withColumns(
            {
                "previous_price": previous_price,
                "label": F.col("price") - previous_price,
                **features,
            }
        )
        .filter(all_not_null("previous_price"))
    )


def train_price_model(warehouse: Warehouse, train_df: DataFrame) -> None:
    """Fit and store a ridge regression of the weekly price change.

    If no example has a nonzero label, the stored model predicts no change.
    """
    weights = {linear.INTERCEPT: 0.0}
    if not train_df.filter("label != 0").isEmpty():
        estimator = LinearRegression(regParam=1e-4, solver="normal")
        weights = linear.fit_weights(estimator, train_df, list(FEATURE_WEEKS))
    linear.store_weights(warehouse, MODEL, weights)


def forecast_prices(warehouse: Warehouse, examples_df: DataFrame) -> DataFrame:
    """Add a `predicted_price` column using the stored model."""
    predicted_change = linear.linear_score(warehouse, MODEL)
    return examples_df.withColumn(
        "predicted_price", F.col("previous_price") + predicted_change
    )


def price_next_week(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_from: date = linear.HOLDOUT_START_DATE,
    target: str | None = None,
) -> DataFrame:
    """Train on the weeks before `holdout_from` and forecast the holdout weeks.

    Reports the RMSE of the model and of a naive baseline that repeats the previous price.
    """
    warehouse = Warehouse(spark, target)
    examples_df = Scratch(spark).save(
        build_price_examples(read_price_facts(spark, data_dir))
    )
    train_price_model(warehouse, examples_df.filter(F.col("date") < holdout_from))
    scored_df = forecast_prices(
        warehouse, examples_df.filter(F.col("date") >= holdout_from)
    )

    prediction_columns = ("predicted_price", "previous_price")
    rmse_exprs = [
        F.sqrt(F.avg((F.col(name) - F.col("price")) ** 2))
        for name in prediction_columns
    ]
    linear.report_errors(warehouse, MODEL, scored_df, *rmse_exprs)
    return scored_df.select(
        "location_key", "product", "date", "price", "previous_price", "predicted_price"
    )
