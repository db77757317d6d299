"""Fit, store and apply linear models, and evaluate them on holdout data."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pumpcast.sources.parquet import create_literal_df
from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import Table

log = logging.getLogger(__name__)

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START_DATE = date(2024, 1, 1)

INTERCEPT = "intercept"


def weights_table(model_name: str) -> Table:
    """Return the table for a model's weights: one row per feature plus one for the intercept."""
    return Table(
        f"model_{model_name}",
        {"feature": "string", "weight": "double"},
        keys=("feature",),
    )


def errors_table(model_name: str) -> Table:
    """Return the table for a model's holdout error and the naive baseline's error."""
    columns = {
        "examples": "bigint",
        "model_error": "double",
        "baseline_error": "double",
    }
    return Table(f"model_{model_name}_errors", columns)


def fit_weights(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Fit a linear estimator to the `label` column and return its weights keyed by feature."""
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = estimator.fit(assembled_df.select("features", "label"))
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, map(float, model.coefficients))),
    }


def store_weights(
    warehouse: Warehouse, model_name: str, weights: dict[str, float]
) -> None:
    """Overwrite a model's stored weights."""
    table = weights_table(model_name)
    warehouse.replace(
        table, create_literal_df(warehouse.spark, table, list(weights.items()))
    )


def linear_score(warehouse: Warehouse, model_name: str) -> Column:
    """Return a stored model's linear predictor: the intercept plus the weighted feature sum."""
    weights = dict(warehouse.read(weights_table(model_name)).collect())
    intercept = F.lit(weights.pop(INTERCEPT))
    return sum(
        (F.col(feature) * weight for feature, weight in sorted(weights.items())),
        intercept,
    )


def report_errors(
    warehouse: Warehouse,
    model_name: str,
    scored_df: DataFrame,
    model_error: Column,
    baseline_error: Column,
) -> Row:
    """Compute, store, log and return the model and baseline errors over the scored examples."""
    metrics_df = scored_df.agg(
        F.count("*").alias("examples"),
        model_error.alias("model_error"),
        baseline_error.alias("baseline_error"),
    )
    metrics = warehouse.replace(errors_table(model_name), metrics_df).first()
    log.info(
        "%s on %d held-out examples: error %s, naive answer's error %s",
        model_name,
        *metrics,
    )
    return metrics
