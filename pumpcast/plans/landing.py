"""Land raw HTTP responses and read them back, so downstream steps never need to refetch."""

from datetime import date, datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.functions.dates import within_utc_days
from pumpcast.operators.joins import shuffle_unless_small
from pumpcast.operators.ranking import order_desc_nulls_last, latest_per_key
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import RUN_PARTITION_COLUMN, Warehouse
from pumpcast.tables import Table

# Maximum number of ids to push down to the scan as an IN filter. Larger sets use a semi join.
MAX_LISTED_IDS = 20_000


def land_responses(
    warehouse: Warehouse, log_table: Table, responses_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Append responses to a log table with new ids and return the stored rows.

    This write is the only action that triggers the HTTP requests. A retried task repeats its
    requests, but only one attempt is committed, so each response lands exactly once. `fetched_at`
    defaults to the run time unless the transport has set it.
    """
    (id_column,) = log_table.keys
    max_id = warehouse.read(log_table).agg(F.max(id_column)).first()[0] or 0
    new_id = F.monotonically_increasing_id() + (max_id + 1)
    timestamp_columns = ["fetched_at"] if "fetched_at" in responses_df.columns else []
    fetched_at = F.coalesce(*timestamp_columns, F.lit(run_time))
    with_metadata_df = responses_df.withColumns(
        {id_column: new_id, "fetched_at": fetched_at}
    )
    # The run id starts with its UTC date, so readers can prune partitions from earlier days.
    run_id = f"{run_time.astimezone(timezone.utc):%Y-%m-%dT%H%M%S}-{uuid4().hex[:8]}"
    return warehouse.record(log_table, with_metadata_df, run_id)


def read_responses_for_day(
    warehouse: Warehouse, log_table: Table, day: date
) -> DataFrame:
    """Read the responses fetched or landed on the given UTC day, including `part_run`."""
    fetched_on_day = within_utc_days(F.col("fetched_at"), day, day)
    return warehouse.read_log(log_table, since=day).filter(
        F.col(RUN_PARTITION_COLUMN).startswith(str(day)) | fetched_on_day
    )


def get_latest_responses(
    responses_df: DataFrame, id_column: str, urls_df: DataFrame
) -> DataFrame:
    """Return the latest response for each `url`, ranking on metadata without reading bodies."""
    metadata_df = responses_df.select(
        "url", "fetched_at", id_column, RUN_PARTITION_COLUMN
    )
    latest_df = latest_per_key(metadata_df, ["url"], ["fetched_at", id_column])
    ids_df = latest_df.join(
        shuffle_unless_small(urls_df.select("url").distinct()), "url", "left_semi"
    )
    return filter_responses_by_id(responses_df, id_column, ids_df)


def get_latest_response(responses_df: DataFrame, id_column: str, url: str) -> DataFrame:
    """Like `get_latest_responses` for a single URL, using a scan filter instead of a join."""
    url_responses_df = responses_df.filter(F.col("url") == url)
    latest_df = url_responses_df.orderBy(
        *order_desc_nulls_last(["fetched_at", id_column])
    ).limit(1)
    return filter_responses_by_id(url_responses_df, id_column, latest_df)


def filter_responses_by_id(
    responses_df: DataFrame, id_column: str, ids_df: DataFrame
) -> DataFrame:
    """Keep responses whose id and `part_run` are in `ids_df`, pruning all other run partitions."""
    ids_df = ids_df.select(id_column, RUN_PARTITION_COLUMN)
    collected = ids_df.limit(MAX_LISTED_IDS + 1).toArrow().to_pydict()
    if len(collected[RUN_PARTITION_COLUMN]) <= MAX_LISTED_IDS:
        id_literals = (
            ", ".join(f"{response_id}L" for response_id in collected[id_column])
            or "NULL"
        )
        return responses_df.filter(
            F.col(RUN_PARTITION_COLUMN).isin(*set(collected[RUN_PARTITION_COLUMN]))
        ).filter(f"{id_column} IN ({id_literals})")
    ids_df = Scratch(responses_df.sparkSession).save(ids_df)
    (run_ids,) = ids_df.agg(F.collect_set(RUN_PARTITION_COLUMN)).first()
    return responses_df.filter(F.col(RUN_PARTITION_COLUMN).isin(*run_ids)).join(
        ids_df, id_column, "left_semi"
    )
