"""Validate the weather API's JSON responses and explode the valid ones into daily rows."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_of, any_of, first_matching_label
from pumpcast.functions.parsing import parse_iso_date
from pumpcast.functions.statuses import (
    OK,
    request_failure_conditions,
    request_succeeded,
)
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse, read_table
from pumpcast.tables import WEATHER, WEATHER_RESPONSES, Table

log = logging.getLogger(__name__)

# The source name, and the mapping from our measure columns to its API variables.
SOURCE = "open-meteo"
VARIABLES = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "precip_sum": "precipitation_sum",
}

REJECTED_RESPONSES = Table(
    "quarantine_weather_responses",
    {**WEATHER_RESPONSES.columns, "verdict": "string"},
    is_log=True,
)

DAILY_ARRAY_FIELDS = ("time", *VARIABLES.values())
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _daily_field_ddl(measure_type: str) -> str:
    measures_ddl = ", ".join(
        f"{name} array<{measure_type}>" for name in VARIABLES.values()
    )
    return f"daily struct<time array<string>, {measures_ddl}>"


def _parse_with_sentinel(body: Column, *fields: str) -> Column:
    """Parse `body` as the first element of a JSON array, followed by a sentinel element.

    Spark stops reading after the first JSON value, so it would otherwise accept trailing content.
    The sentinel holds a hash of the body so that the body cannot spoof it.
    """
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(',{"seal":'), F.xxhash64(body), F.lit("}]")
    )
    element_ddl = ", ".join([*fields, "seal bigint"])
    return F.from_json(
        wrapped_json, f"array<struct<{element_ddl}>>", STRICT_JSON_OPTIONS
    )


def _is_single_json_object(parsed_col: str) -> Column:
    """Check from `_parse_with_sentinel` output that the body is one complete JSON object."""
    sentinel_matches = F.equal_null(F.get(parsed_col, 1)["seal"], F.xxhash64("body"))
    return sentinel_matches & F.isnotnull(F.get(parsed_col, 0))


def _has_arrays(daily: Column) -> Column:
    return all_of(F.isnotnull(daily[name]) for name in DAILY_ARRAY_FIELDS)


def _with_parsed_body(responses_df: DataFrame) -> DataFrame:
    """Parse each body into `daily` and `dates`, and set `fits` if it matches the declared schema.

    Only mismatched bodies are parsed again, to diagnose the failure: `untyped` reads the measures
    as strings, and `bare` checks the JSON syntax only.
    """
    body = F.when(request_succeeded(), F.col("body"))
    mismatched_body = F.when(~F.col("fits"), body)
    return (
        responses_df.withColumn(
            "typed", _parse_with_sentinel(body, _daily_field_ddl("double"))
        )
        .withColumn("daily", F.get("typed", 0)["daily"])
        .withColumn(
            "fits", _is_single_json_object("typed") & _has_arrays(F.col("daily"))
        )
        .withColumn(
            "untyped", F.from_json(mismatched_body, _daily_field_ddl("string"))["daily"]
        )
        .withColumn("bare", _parse_with_sentinel(mismatched_body))
        .withColumn(
            "dates",
            F.transform(F.coalesce("untyped.time", "daily.time"), parse_iso_date),
        )
    )


def _failure_conditions() -> dict[str, Column]:
    """Return the failure conditions for a parsed response, keyed by verdict in priority order."""
    schema_mismatch = ~F.col("fits")
    day_count = F.array_size("dates")
    measure_lengths = [
        F.coalesce(F.array_size(f"untyped.{name}"), F.array_size(f"daily.{name}"))
        for name in VARIABLES.values()
    ]
    return {
        **request_failure_conditions(),
        "bad_json": schema_mismatch & ~_is_single_json_object("bare"),
        "missing_field": schema_mismatch & ~_has_arrays(F.col("untyped")),
        "unequal_lengths": any_of(length != day_count for length in measure_lengths),
        "bad_date": F.array_size(F.array_distinct(F.array_compact("dates")))
        < day_count,
        "bad_value": schema_mismatch,
    }


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Add a `verdict` column to each response: `ok`, or the first check that it fails.

    A valid response gets `days`, an array of `(date, temp_max, temp_min, precip_sum)`, and a null
    `body`. Materialize the result before filtering it, or Spark re-parses the bodies for the filter.
    """
    validated_df = _with_parsed_body(responses_df).withColumn(
        "verdict", first_matching_label(_failure_conditions(), OK)
    )
    days = F.arrays_zip(
        F.col("dates").alias("date"),
        *[
            F.col(f"daily.{variable}").alias(measure)
            for measure, variable in VARIABLES.items()
        ],
    )
    is_ok = F.col("verdict") == OK
    return validated_df.select(
        *[name for name in responses_df.columns if name != "body"],
        F.when(~is_ok, F.col("body")).alias("body"),
        "verdict",
        F.when(is_ok, days).alias("days"),
    )


def filter_rejected_responses(validated_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation and must not be loaded into bronze."""
    return validated_df.filter(F.col("verdict") != OK)


def explode_daily_rows(validated_df: DataFrame) -> DataFrame:
    """Explode each valid response into one bronze row per day, keeping its `response_id`.

    Coordinates come from the request, since those in the body refer to the API's grid point.
    """
    return validated_df.select(
        "*",
        F.inline("days"),
        F.lit(SOURCE).alias("source"),
        F.col("fetched_at").alias("ingested_at"),
    ).select("response_id", *WEATHER.columns)


def validate_weather_responses(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Validate all landed responses and quarantine the invalid ones with their body and verdict."""
    validated_df = validate_responses(read_table(spark, data_dir, WEATHER_RESPONSES))
    day_counts_df = validated_df.withColumn("day_count", F.array_size("days")).drop(
        "days"
    )
    verdicts_df = Scratch(spark).save(day_counts_df)
    Warehouse(spark, target).record(
        REJECTED_RESPONSES, filter_rejected_responses(verdicts_df), "validation"
    )
    return verdicts_df.select("response_id", "location_key", "verdict", "day_count")


def parse_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed responses into daily rows and log the rejection counts by verdict."""
    validated_df = Scratch(spark).save(
        validate_responses(read_table(spark, data_dir, WEATHER_RESPONSES))
    )
    rejected_counts = dict(
        filter_rejected_responses(validated_df).groupBy("verdict").count().collect()
    )
    log.info(
        "rejected %d weather responses: %s",
        sum(rejected_counts.values()),
        rejected_counts,
    )
    return explode_daily_rows(validated_df)
