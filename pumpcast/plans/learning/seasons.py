"""Fit a seasonal temperature curve for each location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_not_null
from pumpcast.functions.dates import year_angle
from pumpcast.plans.star.facts import read_weather_facts


def fit_seasonal_model(facts_df: DataFrame, min_days: int = 180) -> DataFrame:
    """Fit `temp_max = level + cos_coef * cos + sin_coef * sin` per location by least squares.

    The fit needs only means and covariances, which a single aggregation computes for all
    locations. The two remaining normal equations are solved with Cramer's rule.
    """
    angle = year_angle("date")
    observations_df = facts_df.filter(all_not_null("temp_max")).select(
        "location_key",
        F.cos(angle).alias("c"),
        F.sin(angle).alias("s"),
        F.col("temp_max").alias("t"),
    )
    moments_df = observations_df.groupBy("location_key").agg(
        F.count("*").alias("day_count"),
        *[F.avg(name).alias(f"mean_{name}") for name in "cst"],
        *[
            F.covar_pop(*pair).alias(pair)
            for pair in ("cc", "ss", "cs", "ct", "st", "tt")
        ],
    )
    coefficients_df = moments_df.filter(F.col("day_count") >= min_days).selectExpr(
        "*",
        "try_divide(ct * ss - st * cs, cc * ss - cs * cs) AS cos_coef",
        "try_divide(st * cc - ct * cs, cc * ss - cs * cs) AS sin_coef",
    )
    return coefficients_df.selectExpr(
        "location_key",
        "day_count",
        "mean_t - cos_coef * mean_c - sin_coef * mean_s AS level",
        "cos_coef",
        "sin_coef",
        # On a perfect fit, floating-point error can make the residual variance slightly negative.
        "sqrt(abs(tt - cos_coef * ct - sin_coef * st)) AS rmse",
    )


def seasonal_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each location's annual curve of maximum temperature, as a baseline for any date."""
    return fit_seasonal_model(read_weather_facts(spark, data_dir))
