"""Tests for the jobs' broadcasts, shuffle volume and partition sizes."""

from itertools import product

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pumpcast.operators import ranges
from pumpcast.plans.daily import summarize_tables
from pumpcast.plans.prices.downloads import parse_downloads
from pumpcast.plans.prices.fetch import decode_pages
from pumpcast.plans.prices.load import catch_up_price_feeds
from pumpcast.plans.star import checks, models
from pumpcast.plans.star.facts import build_silver_weather
from pumpcast.plans.star.staleness import find_stale_gold_rows
from pumpcast.plans.upserts import upsert_by_precedence
from pumpcast.settings import DEFAULT_RUN_DAY
from pumpcast.sources.scratch import Scratch
from pumpcast.streaming.prices import files_of_no_feed, prices_for_feeds
from pumpcast.tables import PRICE_FEEDS, PRICE_FILES, WEATHER
from tests.support import assert_same_rows, collect_sorted_tuples
from tests.worlds import write_price_source_tables

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write, in the order the writes start."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def test_price_load_does_not_broadcast_data_that_is_small_only_when_compressed(
    spark, data_dir, setting, written_plans
):
    write_price_source_tables(data_dir)
    expected = collect_sorted_tuples(catch_up_price_feeds(spark, data_dir))
    written_plans.clear()
    setting(BROADCAST_THRESHOLD, "8k")
    assert (
        expected
        and collect_sorted_tuples(catch_up_price_feeds(spark, data_dir)) == expected
    )
    assert written_plans and not any("Broadcast" in plan for plan in written_plans)


def sum_plan_metric(df, metric: str) -> int:
    """Execute the DataFrame and sum a metric over all nodes of its physical plan."""

    def sum_subtree(node) -> int:
        metrics = node.metrics()
        children = node.children()
        node_value = metrics.apply(metric).value() if metrics.contains(metric) else 0
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("declared", ["", "; charset=UTF-8", '; Charset="ISO-8859-1"'])
def test_pages_in_common_charsets_are_not_sent_to_python_workers(spark, declared):
    content = F.repeat(F.col("id").cast("string"), 100_000).cast("binary")
    responses_df = spark.range(10, numPartitions=1).withColumns(
        {"content": content, "content_type": F.lit(f"text/html{declared}")}
    )
    lengths_df = decode_pages(responses_df).select(F.length("html"))
    assert sum_plan_metric(lengths_df, "pythonDataSent") < 100_000
    assert collect_sorted_tuples(lengths_df) == [(100_000,)] * 10


@pytest.mark.parametrize("charset", ["utf-8", "iso-8859-1", "windows-1252"])
def test_decoding_arbitrary_bytes_matches_python_codecs(spark, charset):
    # Synthetic input: short sequences of the boundary values of UTF-8's byte ranges.
    boundary_bytes = (
        b"\x00A\x80\x8f\x90\x9f\xa0\xbb\xbf\xc0\xc2\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5"
    )
    rows = [
        (bytes(sequence),)
        for size in range(5)
        for sequence in product(boundary_bytes, repeat=size)
    ]
    responses_df = spark.createDataFrame(rows, "content binary")
    pages_df = decode_pages(
        responses_df.withColumn("content_type", F.lit(f"text/html;charset={charset}"))
    )
    decoded = collect_sorted_tuples(pages_df, "content", "html")
    assert len(decoded) == len(rows)
    assert not [
        (data, html)
        for data, html in decoded
        if html != data.decode(charset, "replace")
    ]


@pytest.fixture
def bronze(spark, warehouse, monkeypatch):
    """Write bronze weather with 10,000 keys (some with nulls, one hot) and target 1,000 rows per task."""
    monkeypatch.setattr(ranges, "TASK_ROWS", 1_000)
    monkeypatch.setattr(ranges, "MIN_TASK_ROWS", 1_000)
    null_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in WEATHER.columns.items()
    }
    populated_columns = {
        "date": F.expr(
            "date_add(DATE '2024-01-01', int(nullif(least(id, 9999) % 200, 0)))"
        ),
        "location_key": F.expr("string(nullif(least(id, 9999) DIV 200, 0))"),
        "temp_max": F.col("id").cast("double"),
    }
    return warehouse.replace(
        WEATHER, spark.range(20_000).withColumns(null_columns | populated_columns)
    )


def test_silver_checks_use_bounded_partition_sizes(warehouse, bronze):
    silver_df = checks.read_published_models(warehouse)[models.SILVER_WEATHER.name]
    assert_same_rows(silver_df, build_silver_weather(bronze))
    assert max(
        collect_sorted_tuples(
            silver_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ) < (2_000,)


def test_fact_table_is_built_with_one_shuffle(warehouse, bronze, written_plans):
    expected = collect_sorted_tuples(
        models.build_weather_fact_table(build_silver_weather(bronze))
    )
    assert collect_sorted_tuples(models.store_weather_fact(warehouse)) == expected
    warehouse.rewrite(WEATHER, build_silver_weather(bronze))
    assert collect_sorted_tuples(models.store_weather_fact(warehouse)) == expected
    assert written_plans[-1].count("Exchange") == 1


def test_staleness_check_shuffles_silver_and_gold_once_each(warehouse, bronze, setting):
    fact_df = models.store_weather_fact(warehouse).filter("temp_max NOT IN (0, 201)")
    setting(BROADCAST_THRESHOLD, "-1")
    setting("spark.sql.adaptive.enabled", "false")
    stale_df = find_stale_gold_rows(
        build_silver_weather(bronze), fact_df.replace(200.0, -1.0, "temp_max")
    )
    assert 20_000 <= sum_plan_metric(stale_df, "shuffleRecordsWritten") < 21_000
    assert collect_sorted_tuples(stale_df, "temp_max", "problem") == [
        (0, "missing"),
        (200, "outdated"),
        (201, "missing"),
    ]


@pytest.mark.usefixtures("bronze")
def test_silver_summary_partition_count_scales_with_row_count(warehouse):
    summary_df = summarize_tables(warehouse)
    assert ", 20), REPARTITION_BY_NUM" in get_executed_plan(summary_df)
    table_counts = collect_sorted_tuples(
        summary_df, "table_name", "row_count", "location_count"
    )
    assert (models.SILVER_WEATHER.name, 10_000, 49) in table_counts


def test_parsed_prices_join_feeds_without_broadcast(
    spark, data_dir, warehouse, setting
):
    write_price_source_tables(data_dir)
    parsed_df = Scratch(spark).save(
        parse_downloads(warehouse.read(PRICE_FILES), DEFAULT_RUN_DAY)
    )
    feeds_df = warehouse.read(PRICE_FEEDS)
    expected = {
        join_fn: collect_sorted_tuples(join_fn(parsed_df, feeds_df))
        for join_fn in (prices_for_feeds, files_of_no_feed)
    }
    setting(BROADCAST_THRESHOLD, "8k")
    for join_fn, rows in expected.items():
        assert "Broadcast" not in get_executed_plan(join_fn(parsed_df, feeds_df))
        assert rows and collect_sorted_tuples(join_fn(parsed_df, feeds_df)) == rows


def test_upsert_with_conflicting_keys_shuffles_once(warehouse, bronze, written_plans):
    source_df = bronze.filter("temp_max < 10100")
    order_by = [F.desc("temp_max")]
    for parity in range(2):
        written_plans.clear()
        upsert_by_precedence(
            warehouse,
            models.SILVER_WEATHER,
            source_df.filter(f"temp_max % 2 = {parity}"),
            order_by,
        )
        assert sum(plan.count("Exchange") for plan in written_plans) == 1
    assert_same_rows(
        warehouse.read(models.SILVER_WEATHER), build_silver_weather(source_df)
    )
