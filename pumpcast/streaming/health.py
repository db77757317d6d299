"""Hourly health metrics for HTTP requests to external sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pumpcast.functions.dates import utc_hour
from pumpcast.functions.statuses import request_failure_conditions
from pumpcast.operators.joins import union_all
from pumpcast.sources.warehouse import Warehouse
from pumpcast.streaming.runner import start_stream
from pumpcast.tables import LISTING_PAGES, PRICE_FILES, WEATHER_RESPONSES, Table

# HTTP response log tables, keyed by the `kind` they are reported under.
FETCH_LOGS = {
    "weather": WEATHER_RESPONSES,
    "listing": LISTING_PAGES,
    "workbook": PRICE_FILES,
}

# The state is only three rows per hour, regardless of traffic.
STATE_PARTITIONS = 4

FETCH_HEALTH = Table(
    "fetch_health",
    {
        "kind": "string",
        "hour_start": "timestamp",
        "calls": "bigint",
        "no_answer": "bigint",
        "http_errors": "bigint",
    },
    keys=("kind", "hour_start"),
)


def compute_hourly_health(requests_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Count requests, missing responses and HTTP errors per kind and UTC hour.

    Response bodies are not read.
    """
    hour_start = utc_hour("fetched_at").alias("hour_start")
    requests_df = union_all(
        log_df.select(F.lit(kind).alias("kind"), hour_start, "status")
        for kind, log_df in requests_by_kind.items()
    )
    failure_conditions = request_failure_conditions()
    return requests_df.groupBy("kind", "hour_start").agg(
        F.count("*").alias("calls"),
        F.count_if(failure_conditions["no_answer"]).alias("no_answer"),
        F.count_if(failure_conditions["http_error"]).alias("http_errors"),
    )


def start_fetch_health(
    warehouse: Warehouse,
    requests_by_kind: Mapping[str, DataFrame],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the hourly counts table, which is small enough to overwrite on every batch."""

    def process_batch(batch_df: DataFrame, _run_id: str) -> None:
        warehouse.replace(FETCH_HEALTH, batch_df)

    counts_df = compute_hourly_health(requests_by_kind)
    return start_stream(
        warehouse,
        "fetch_health",
        counts_df,
        process_batch,
        trigger_interval,
        "complete",
        STATE_PARTITIONS,
    )
