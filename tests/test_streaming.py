"""Streaming tests with out-of-order input and a crash between a batch's write and its commit."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pumpcast.plans.prices.downloads import SKIPPED_FILES
from pumpcast.plans.weather.responses import REJECTED_RESPONSES
from pumpcast.sources.warehouse import read_table
from pumpcast.statements import load_statement
from pumpcast.streaming import health, prices, runner, weather
from pumpcast.tables import (
    LISTING_PAGES,
    PRICE_FEEDS,
    PRICE_FILES,
    WEATHER,
    WEATHER_RESPONSES,
)
from tests import brute_force
from tests.support import (
    Stop,
    create_arrow_table,
    assert_same_rows,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)
from tests.worlds import write_price_source_tables

NUM_BATCHES = 3


@pytest.fixture
def arriving(spark, sample_dir, tmp_path):
    def create_stream(table, source_dir=sample_dir, duplicate_rows=False):
        rows = read_rows(source_dir, table) * (1 + duplicate_rows)
        landing_dir = tmp_path / table.name
        random.Random(1).shuffle(rows)
        landing_dir.mkdir()
        for batch in range(NUM_BATCHES):
            pq.write_table(
                create_arrow_table(table, rows[batch::NUM_BATCHES]),
                landing_dir / f"{batch}.parquet",
            )
        return runner.read_file_stream(
            spark, str(landing_dir), table, files_per_batch=1
        )

    return create_stream


@pytest.fixture
def run_with_crash(monkeypatch):
    """Return a runner that crashes a stream after writing batch two, then restarts to replay it."""
    written_batch_ids = []

    def start_stream(warehouse, name, rows, store, *args, **kwargs):
        def write_and_crash_once(batch_df, run_id):
            store(batch_df, run_id)
            written_batch_ids.append(run_id[-1])
            if len(written_batch_ids) == 2:
                raise Stop

        return runner.start_stream(
            warehouse, name, rows, write_and_crash_once, *args, **kwargs
        )

    def run(start_query, *args):
        with pytest.raises(StreamingQueryException, match="Stop"):
            start_query(*args).awaitTermination()
        start_query(*args).awaitTermination()
        assert written_batch_ids == ["0", "1", "1", "2"]

    for module in (health, prices, weather):
        monkeypatch.setattr(module, "start_stream", start_stream)
    return run


def test_weather_ingest(warehouse, sample_dir, arriving, run_with_crash):
    run_with_crash(weather.start_weather_ingest, warehouse, arriving(WEATHER_RESPONSES))
    actual_df = warehouse.read(weather.STREAMED_WEATHER).drop("response_id")
    assert_same_rows(actual_df, run_sql(sample_dir, load_statement("streamed_weather")))
    expected_rejected = [
        (row["response_id"],)
        for row in run_sql(sample_dir, load_statement("weather_response_verdicts"))
        if row["verdict"] != "ok" or row["location_key"] is None
    ]
    assert collect_sorted_tuples(
        warehouse.read(REJECTED_RESPONSES), "response_id"
    ) == sorted(expected_rejected)


def test_silver_weather(warehouse, sample_dir, arriving, run_with_crash):
    run_with_crash(weather.start_silver_weather, warehouse, arriving(WEATHER))
    expected = run_sql(sample_dir, load_statement("silver_weather_daily"))
    assert_same_rows(warehouse.read(weather.SILVER_WEATHER), expected)


def test_monthly_weather(warehouse, sample_dir, arriving, run_with_crash):
    run_with_crash(weather.start_monthly_weather, warehouse, arriving(WEATHER))
    expected = run_sql(sample_dir, load_statement("monthly_weather_totals"))
    assert_same_rows(
        warehouse.read(weather.MONTHLY_WEATHER).drop("month_start"), expected
    )


def test_price_workbooks(spark, warehouse, data_dir, arriving, run_with_crash):
    write_price_source_tables(data_dir)
    feeds_df = read_table(spark, data_dir, PRICE_FEEDS)
    reference_model = brute_force.PriceLoadModel(data_dir)
    run_with_crash(
        prices.start_price_workbooks,
        warehouse,
        arriving(PRICE_FILES, data_dir),
        feeds_df,
    )
    actual_df = warehouse.read(prices.STREAMED_PRICES).drop("file_id", "entity")
    assert_same_rows(actual_df, reference_model.streamed())
    expected_skipped = [
        (file["file_id"],)
        for file in reference_model.files
        if not any(
            brute_force.parse_price_file(file, feed)[2]
            for feed in reference_model.feeds
        )
    ]
    assert collect_sorted_tuples(warehouse.read(SKIPPED_FILES), "file_id") == sorted(
        expected_skipped
    )


def test_link_watch_deduplicates_redelivered_snapshots(
    warehouse, sample_dir, arriving, run_with_crash
):
    run_with_crash(
        prices.start_link_watch, warehouse, arriving(LISTING_PAGES, duplicate_rows=True)
    )
    expected = run_sql(sample_dir, load_statement("link_register"))
    assert_same_rows(warehouse.read(prices.LINK_REGISTER), expected)
    queued_urls = collect_sorted_tuples(warehouse.read(prices.DOWNLOAD_QUEUE), "url")
    assert queued_urls == sorted((row["url"],) for row in expected)


def test_fetch_health(warehouse, sample_dir, arriving, run_with_crash):
    streams = {kind: arriving(table) for kind, table in health.FETCH_LOGS.items()}
    run_with_crash(health.start_fetch_health, warehouse, streams)
    expected = run_sql(sample_dir, load_statement("hourly_fetch_health"))
    assert_same_rows(warehouse.read(health.FETCH_HEALTH), expected)
    state_dir = warehouse.root / "_checkpoints" / "fetch_health" / "state" / "0"
    assert (
        sum(entry.name.isdigit() for entry in state_dir.children())
        == health.STATE_PARTITIONS
    )
    assert warehouse.spark.conf.get(runner.SHUFFLE_PARTITIONS_KEY) == "8"
