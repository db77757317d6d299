"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory."""

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pumpcast.sources.paths import TempFolder, SharedPath

CHECKPOINT_DIR_ENV_VAR = "PUMPCAST_CHECKPOINT_DIR"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave that unset.

    Such a session uses the folder in `PUMPCAST_CHECKPOINT_DIR`, or else Spark's own warehouse.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return os.environ.get(CHECKPOINT_DIR_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def create_session_folder(spark: SparkSession, label: str) -> TempFolder:
    """Create a checkpoint subdirectory that is deleted when the Spark application exits."""
    temp_dir = TempFolder(
        SharedPath(spark, get_checkpoint_dir(spark)), f"pumpcast-{label}"
    )
    temp_dir.create_for_session()
    return temp_dir


class Scratch:
    """A private temporary directory for DataFrames that several steps reuse.

    Saving truncates the lineage: expensive work is not recomputed for each consumer or after an
    executor is lost, and the planner picks join strategies from the actual size. As a context
    manager, it deletes the directory on exit. Otherwise the directory lasts for the session, so a
    lazily evaluated result can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_session_folder(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back."""
        path = str(self._folder / uuid4().hex)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
