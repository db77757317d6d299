"""Schemas of the source tables. Derived tables are declared alongside the jobs that build them."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        columns: Column names and their Spark SQL types, in order. All columns are nullable.
        keys: The logical primary key. Checks report violations, but it is not enforced.
        month_of: The date column used to partition the table by month. It is one of
            the keys, so a row never moves between months.
        is_log: Whether the table is append-only, with one partition per run.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    month_of: str | None = None
    is_log: bool = False

    @property
    def bucket_by(self) -> str:
        """The hash bucketing column of a monthly table: the first key other than `month_of`."""
        return next(key for key in self.keys if key != self.month_of)

    @property
    def sort_by(self) -> list[str]:
        """The key columns with the date last, which is the sort order that compresses best."""
        return sorted(self.keys, key=lambda key: key == self.month_of)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


LOCATIONS = Table(
    "bronze_locations",
    {
        "location_key": "string",
        "city": "string",
        "state": "string",
        "region": "string",
        "latitude": "double",
        "longitude": "double",
    },
    keys=("location_key",),
)

WEATHER = Table(
    "bronze_weather_daily",
    {
        "date": "date",
        "location_key": "string",
        "latitude": "double",
        "longitude": "double",
        "temp_max": "double",
        "temp_min": "double",
        "precip_sum": "double",
        "source": "string",
        "ingested_at": "timestamp",
    },
    keys=("date", "location_key"),
    month_of="date",
)

MEASURES = ("temp_max", "temp_min", "precip_sum")

WEATHER_STAGING = Table("stg_weather_load", WEATHER.columns, WEATHER.keys)

WEATHER_TEXT = Table(
    "weather_text_load",
    {"row_id": "bigint", **dict.fromkeys(WEATHER.columns, "string")},
    keys=("row_id",),
)

WEATHER_RESPONSES = Table(
    "weather_responses",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp",
        "location_key": "string",
        "latitude": "double",
        "longitude": "double",
        "status": "int",
        "body": "string",
        "error": "string",
    },
    keys=("response_id",),
    is_log=True,
)

PRICES = Table(
    "bronze_prices_daily",
    {
        "date": "date",
        "location_key": "string",
        "product": "string",
        "price": "double",
        "currency": "string",
        "unit": "string",
        "source": "string",
        "ingested_at": "timestamp",
    },
    keys=("date", "location_key", "product"),
    month_of="date",
)

PRICES_STAGING = Table("stg_prices_load", PRICES.columns, PRICES.keys)

PRICE_FEEDS = Table(
    "price_feeds",
    {
        "entity": "string",
        "source": "string",
        "page_url": "string",
        "state": "string",
        "municipality": "string",
        "location_key": "string",
    },
    keys=("entity",),
)

INGESTION_STATE = Table(
    "ingestion_state",
    {
        "source": "string",
        "entity": "string",
        "last_loaded_date": "date",
        "updated_at": "timestamp",
    },
    keys=("source", "entity"),
)

LISTING_PAGES = Table(
    "listing_pages",
    {
        "page_id": "bigint",
        "fetched_at": "timestamp",
        "url": "string",
        "status": "int",
        "html": "string",
        "error": "string",
    },
    keys=("page_id",),
    is_log=True,
)

PRICE_FILES = Table(
    "price_files",
    {
        "file_id": "bigint",
        "fetched_at": "timestamp",
        "url": "string",
        "status": "int",
        "content": "binary",
        "error": "string",
    },
    keys=("file_id",),
    is_log=True,
)

ARCHIVE_SHEET_ROWS = Table(
    "archive_sheet_rows",
    {
        "url": "string",
        "sheet_idx": "int",
        "sheet_name": "string",
        "row_idx": "int",
        "cells": "array<string>",
    },
    keys=("url", "sheet_idx", "row_idx"),
)

SOURCE_TABLES = (
    LOCATIONS,
    WEATHER,
    WEATHER_STAGING,
    WEATHER_TEXT,
    WEATHER_RESPONSES,
    PRICES,
    PRICES_STAGING,
    PRICE_FEEDS,
    INGESTION_STATE,
    LISTING_PAGES,
    PRICE_FILES,
    ARCHIVE_SHEET_ROWS,
)
