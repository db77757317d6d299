"""Cluster locations into climate zones by mean temperature and precipitation."""

from collections import defaultdict

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_not_null
from pumpcast.plans.reports.by_area import MEAN_COLUMN_NAMES
from pumpcast.plans.star.facts import read_weather_facts
from pumpcast.sources.parquet import create_literal_df
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import MEASURES, Table

NUM_ZONES = 5
FEATURES = list(MEAN_COLUMN_NAMES.values())

# Seeded k-means initialization depends on the partition count, so it is fixed for any data size.
FIT_PARTITIONS = 8

# Features are rounded to this many decimals so floating-point summation order cannot change a zone.
DECIMALS = 9

# One centroid coordinate per row, standardized by `mean` and `scale`. Constant features have scale 0.
ZONE_CENTROIDS = Table(
    "model_climate_zones",
    {
        "zone": "int",
        "feature": "string",
        "centre": "double",
        "mean": "double",
        "scale": "double",
    },
    keys=("zone", "feature"),
)


def build_climate_profiles(facts_df: DataFrame, min_days: int = 28) -> DataFrame:
    """Average each measure per location, requiring `min_days` days with all three measures."""
    profiles_df = (
        facts_df.filter(all_not_null(*MEASURES))
        .groupBy("location_key")
        .agg(
            F.count("*").alias("day_count"),
            *[
                F.avg(measure).alias(name)
                for measure, name in MEAN_COLUMN_NAMES.items()
            ],
        )
    )
    return profiles_df.filter(F.col("day_count") >= min_days)


def _standardize(feature: str, mean: float, scale: float) -> Column:
    return F.round((F.col(feature) - mean) / scale, DECIMALS) if scale else F.lit(0.0)


def _compute_scaling_params(profiles_df: DataFrame) -> list[tuple[str, float, float]]:
    """Return a `(feature, mean, scale)` tuple for each feature, computed across locations."""
    means, stddevs = profiles_df.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    ).first()
    scales = [stddev if (stddev or 0) > 10**-DECIMALS else 0.0 for stddev in stddevs]
    return list(zip(FEATURES, means, scales))


def _fit_centroids(
    profiles_df: DataFrame, features: list[Column], num_zones: int, partitions: int
) -> list[list[float]]:
    """Fit k-means, partitioning and sorting by key so input splits cannot affect initialization."""
    features_df = (
        profiles_df.repartition(partitions, "location_key")
        .sortWithinPartitions("location_key")
        .select(array_to_vector(F.array(*features)).alias("features"))
    )
    model = KMeans(k=num_zones, seed=1, initSteps=5, maxIter=100, tol=1e-3).fit(
        features_df
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def train_zone_model(
    warehouse: Warehouse,
    profiles_df: DataFrame,
    num_zones: int = NUM_ZONES,
    partitions: int = FIT_PARTITIONS,
) -> None:
    """Cluster standardized profiles and store the centroids, coolest first, with their scaling."""
    scaling_params = _compute_scaling_params(profiles_df)
    centroids = [[0.0] * len(FEATURES)]
    if any(scale for _, _, scale in scaling_params):
        features = [_standardize(*params) for params in scaling_params]
        centroids = _fit_centroids(profiles_df, features, num_zones, partitions)
    rows = [
        (zone, feature, coordinate, mean, scale)
        for zone, centroid in enumerate(centroids)
        for coordinate, (feature, mean, scale) in zip(centroid, scaling_params)
    ]
    warehouse.replace(
        ZONE_CENTROIDS, create_literal_df(warehouse.spark, ZONE_CENTROIDS, rows)
    )


def assign_zones(warehouse: Warehouse, profiles_df: DataFrame) -> DataFrame:
    """Add the `zone` of the nearest stored centroid, even for locations unseen in training."""
    deltas_by_zone = defaultdict(list)
    for zone, feature, coordinate, mean, scale in sorted(
        warehouse.read(ZONE_CENTROIDS).collect()
    ):
        deltas_by_zone[zone].append(_standardize(feature, mean, scale) - coordinate)
    squared_distances = F.array(
        *[sum(delta**2 for delta in deltas) for deltas in deltas_by_zone.values()]
    )
    nearest_zone = F.array_position("distances", F.array_min("distances")) - 1
    return (
        profiles_df.withColumn("distances", squared_distances.cast("array<double>"))
        .withColumn("zone", nearest_zone.cast("int"))
        .drop("distances")
    )


def climate_zones(
    spark: SparkSession,
    data_dir: str,
    *,
    partitions: int = FIT_PARTITIONS,
    target: str | None = None,
) -> DataFrame:
    """Train and store a five-zone model, and return each location's profile with its zone."""
    warehouse = Warehouse(spark, target)
    profiles_df = Scratch(spark).save(
        build_climate_profiles(read_weather_facts(spark, data_dir))
    )
    train_zone_model(warehouse, profiles_df, partitions=partitions)
    return assign_zones(warehouse, profiles_df)
