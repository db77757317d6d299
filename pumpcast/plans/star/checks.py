"""The star schema's ten data quality checks. Failures are reported but never abort or drop rows."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_not_null
from pumpcast.operators.checks import (
    Check,
    build_check_report,
    find_null_rows,
    find_min_orphan_key,
    find_duplicate_keys,
)
from pumpcast.operators.joins import union_all
from pumpcast.plans.star.facts import (
    build_silver_weather_by_range,
    build_silver_weather,
)
from pumpcast.plans.star.models import (
    DIM_DATE,
    DIM_LOCATION,
    FCT_WEATHER,
    SILVER_WEATHER,
    build_star,
    build_date_dimension,
    build_weather_fact_table,
)
from pumpcast.sources.warehouse import Warehouse, read_table
from pumpcast.tables import LOCATIONS, WEATHER, Table

log = logging.getLogger(__name__)

GOLD_TABLES = (DIM_LOCATION, DIM_DATE, FCT_WEATHER)
MODELS = (SILVER_WEATHER, *GOLD_TABLES)

CHECK_RESULTS = Table(
    "check_results",
    {
        "model": "string",
        "check_name": "string",
        "column_name": "string",
        "failures": "bigint",
        "passed": "boolean",
    },
    keys=("model", "check_name", "column_name"),
)


@dataclass(frozen=True)
class CheckReport:
    """The persisted report of all checks, and the report rows of the failed ones."""

    report: DataFrame
    failed: list[Row]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed


def build_not_null_checks(models: Mapping[str, DataFrame]) -> list[Check]:
    """Build a not-null check for each key column of each model."""
    null_key_rows = {
        table.name: find_null_rows(models[table.name], *table.keys) for table in MODELS
    }
    return [
        Check(table.name, "not_null", key, null_key_rows[table.name], F.isnull(key))
        for table in MODELS
        for key in table.keys
    ]


def build_star_checks(models: Mapping[str, DataFrame]) -> list[Check]:
    """Build all checks: non-null keys, unique keys and fact-to-location referential integrity."""

    def find_duplicates(model: Table) -> DataFrame:
        return find_duplicate_keys(models[model.name], *model.keys)

    unique_checks = [
        Check(model.name, "unique", "-".join(model.keys), find_duplicates(model))
        for model in (SILVER_WEATHER, DIM_LOCATION, DIM_DATE)
    ]
    orphan_key = find_min_orphan_key(
        models[FCT_WEATHER.name], models[DIM_LOCATION.name], "location_key"
    )
    relationship_check = Check(
        FCT_WEATHER.name, "relationship", "location_key", orphan_key
    )
    return [*build_not_null_checks(models), *unique_checks, relationship_check]


def read_published_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the silver view and the persisted gold tables, keyed by name."""
    gold = {table.name: warehouse.read(table) for table in GOLD_TABLES}
    return {
        SILVER_WEATHER.name: build_silver_weather_by_range(warehouse.read(WEATHER)),
        **gold,
    }


def run_star_checks(warehouse: Warehouse) -> CheckReport:
    """Run the checks on the published models, persist the report and log any failures."""
    warehouse.require(*GOLD_TABLES)
    checks = build_star_checks(read_published_models(warehouse))
    report = warehouse.replace(CHECK_RESULTS, build_check_report(checks))
    failed = report.filter("NOT passed").collect()
    for model, check_name, column_name, failures, _ in failed:
        log.warning(
            "%s.%s fails the %s check: %d", model, column_name, check_name, failures
        )
    return CheckReport(report, failed)


def find_rows_with_null_keys(locations: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return model rows that fail a not-null check, once per check. Needs no prebuilt models."""
    null_key_rows = bronze.filter(~all_not_null(*WEATHER.keys))
    silver = build_silver_weather(null_key_rows)
    models = {
        SILVER_WEATHER.name: silver.withColumn("date_day", F.col("date")),
        DIM_LOCATION.name: locations,
        DIM_DATE.name: build_date_dimension(null_key_rows),
        FCT_WEATHER.name: build_weather_fact_table(silver),
    }
    return union_all(
        check.violations.withColumns(
            {"model": F.lit(check.model), "column_name": F.lit(check.column_name)}
        )
        for check in build_not_null_checks(models)
    ).select("model", "column_name", "date_day", "location_key", "city")


def build_and_check_star(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Build the silver view and the three gold tables, and return one result row per check."""
    warehouse = Warehouse(spark, target, upstream=data_dir)
    build_star(warehouse)
    return run_star_checks(warehouse).report


def null_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that violate any of the six not-null checks."""
    return find_rows_with_null_keys(
        read_table(spark, data_dir, LOCATIONS), read_table(spark, data_dir, WEATHER)
    )
