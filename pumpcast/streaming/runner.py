"""Helpers for reading a landing folder as a stream and writing it to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import Table

FILES_PER_BATCH = 1_000
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files in a landing folder using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("recursiveFileLookup", True).parquet(folder)


def start_stream(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
    state_store_provider: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream that calls `process_batch` with each micro-batch and its run ID.

    With a `trigger_interval` such as "5 minutes", the stream keeps running. Without one, it
    processes the available data and stops. A replayed batch gets the same run ID.

    Every batch commits all state partitions, even empty ones. Their number is fixed when the stream
    first starts: `state_partitions`, or by default the session's shuffle partition count.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
        )
        .option("checkpointLocation", str(warehouse.root / "_checkpoints" / name))
        .trigger(**trigger)
    )
    overrides = {
        SHUFFLE_PARTITIONS_KEY: state_partitions,
        STATE_STORE_PROVIDER_KEY: state_store_provider,
    }

    # A stream copies the session config on start, so the original values can be restored right away.
    conf = rows.sparkSession.conf
    original_values = {key: conf.get(key) for key, value in overrides.items() if value}
    for key in original_values:
        conf.set(key, overrides[key])
    try:
        return writer.start()
    finally:
        for key, value in original_values.items():
            conf.set(key, value)
