"""Streaming jobs that update bronze weather, silver weather and the monthly totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pumpcast.functions.conditions import all_not_null
from pumpcast.functions.dates import year_month
from pumpcast.functions.statuses import OK
from pumpcast.operators.ranking import order_desc_nulls_last
from pumpcast.plans.star.facts import FACT_DEDUP_ORDER, SILVER_DEDUP_ORDER, WET_DAY_MM
from pumpcast.plans.star.models import SILVER_WEATHER
from pumpcast.plans.upserts import upsert_by_precedence
from pumpcast.plans.weather.responses import (
    REJECTED_RESPONSES,
    explode_daily_rows,
    validate_responses,
    filter_rejected_responses,
)
from pumpcast.session import run_concurrently
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse
from pumpcast.streaming.runner import start_stream
from pumpcast.tables import WEATHER, Table

# Bronze weather plus each row's source response ID, which breaks ties on `ingested_at`.
STREAMED_WEATHER = Table(
    "bronze_weather_streamed",
    {**WEATHER.columns, "response_id": "bigint"},
    WEATHER.keys,
    month_of="date",
)

# The latest record per location and day, from which the monthly totals are recomputed.
LATEST_DAILY_WEATHER = Table(
    "weather_monthly_days",
    {name: WEATHER.columns[name] for name in (*WEATHER.keys, *FACT_DEDUP_ORDER)},
    WEATHER.keys,
    month_of="date",
)

MONTHLY_WEATHER = Table(
    "weather_monthly",
    {
        "location_key": "string",
        "month_start": "date",
        "year_month": "string",
        "day_count": "bigint",
        "wet_days": "bigint",
        "precip_total": "double",
        "highest_temp": "double",
        "lowest_temp": "double",
    },
    keys=("location_key", "month_start"),
    month_of="month_start",
)


def start_weather_ingest(
    warehouse: Warehouse, responses_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert responses into bronze as they arrive. Late data never overwrites a newer value.

    Invalid responses and those with a null `location_key` are quarantined.
    """

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        is_missing_location = (F.col("verdict") == OK) & F.isnull("location_key")
        verdict = F.when(is_missing_location, "no_location").otherwise(F.col("verdict"))
        with Scratch(warehouse.spark) as scratch:
            validated_df = scratch.save(validate_responses(batch_df)).withColumn(
                "verdict", verdict
            )
            daily_df = explode_daily_rows(
                validated_df.filter(all_not_null("location_key"))
            )
            precedence = order_desc_nulls_last(["ingested_at", "response_id"])
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.record(
                    REJECTED_RESPONSES, filter_rejected_responses(validated_df), run_id
                ),
                lambda: upsert_by_precedence(
                    warehouse, STREAMED_WEATHER, daily_df, precedence
                ),
            )

    return start_stream(
        warehouse, "weather_ingest", responses_df, process_batch, trigger_interval
    )


def start_silver_weather(
    warehouse: Warehouse, bronze: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert bronze rows into silver, handling duplicate, revised and out-of-order records."""

    def process_batch(batch_df: DataFrame, _run_id: str) -> None:
        upsert_by_precedence(
            warehouse,
            SILVER_WEATHER,
            batch_df,
            order_desc_nulls_last(SILVER_DEDUP_ORDER),
        )

    return start_stream(
        warehouse, "silver_weather", bronze, process_batch, trigger_interval
    )


def compute_monthly_totals(facts_df: DataFrame) -> DataFrame:
    """Aggregate precipitation and temperature extremes per location and month."""
    monthly_df = facts_df.groupBy(
        "location_key", F.trunc("date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("day_count"),
        F.count_if(F.col("precip_sum") >= WET_DAY_MM).alias("wet_days"),
        F.sum("precip_sum").alias("precip_total"),
        F.max("temp_max").alias("highest_temp"),
        F.min("temp_min").alias("lowest_temp"),
    )
    return monthly_df.withColumn("year_month", year_month("month_start"))


def start_monthly_weather(
    warehouse: Warehouse, bronze: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly totals in which a revised day replaces its earlier contribution.

    A running maximum cannot retract a value, so the latest daily records are stored and the
    partitions affected by each batch are re-aggregated from them.
    """

    def process_batch(batch_df: DataFrame, _run_id: str) -> None:
        partition_ids = upsert_by_precedence(
            warehouse,
            LATEST_DAILY_WEATHER,
            batch_df,
            order_desc_nulls_last(FACT_DEDUP_ORDER),
        )
        if partition_ids:
            totals_df = compute_monthly_totals(
                warehouse.read(LATEST_DAILY_WEATHER, partition_ids)
            )
            warehouse.replace_parts(MONTHLY_WEATHER, totals_df)

    valid_df = bronze.filter(all_not_null(*WEATHER.keys)).select(
        *LATEST_DAILY_WEATHER.columns
    )
    return start_stream(
        warehouse, "monthly_weather", valid_df, process_batch, trigger_interval
    )
