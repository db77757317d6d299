"""Tests for physical plan properties that matter at scale but do not show in small-data results."""

import contextlib
import io
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pumpcast.operators import merge
from pumpcast.operators.joins import skew_join, salted_join
from pumpcast.plans import landing
from pumpcast.plans.audits import keys, sheets
from pumpcast.plans.prices import archive, downloads, feeds, load
from pumpcast.plans.prices.sheets import RIO_DE_JANEIRO
from pumpcast.plans.reports import by_area, by_location, prices
from pumpcast.plans.star import checks, facts, models
from pumpcast.plans.weather.load import get_latest_responses_per_run
from pumpcast.plans.weather.responses import validate_responses
from pumpcast.plans.weather.staged import preview_merge
from pumpcast.settings import DEFAULT_RUN_DAY
from pumpcast.sources.warehouse import read_table
from pumpcast.tables import (
    ARCHIVE_SHEET_ROWS,
    LISTING_PAGES,
    LOCATIONS,
    PRICE_FILES,
    WEATHER,
    WEATHER_RESPONSES,
)
from tests.support import create_df, collect_sorted_tuples


def get_explain_output(df, mode="simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


@pytest.fixture
def as_if_large(spark):
    """Simulate large data by disabling auto-broadcast and lowering AQE skew thresholds to a few KB."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, _: skew_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        ),
        lambda skewed_df, unique_df: merge.upsert_by_key(skewed_df, unique_df, ["key"]),
        lambda skewed_df, unique_df: merge.classify_batch(
            unique_df, skewed_df, ["key"]
        ),
    ],
    ids=["lookup", "hot target", "hot batch"],
)
def test_skewed_join_key_is_split_across_tasks(spark, hot_rows, join):
    joined_df = join(
        hot_rows, spark.range(100).selectExpr("id + 0 AS key", "id AS value")
    )
    joined_df.collect()
    assert "skew=true" in get_explain_output(joined_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, hot_rows, hot_key
):
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1g")
    skewed_df = hot_rows.withColumn("key", F.expr(f"if(key = 0, {hot_key}, key)"))
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS found")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left", min_piece_rows=200)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_counts = Counter(
        collect_sorted_tuples(joined_df.select(F.spark_partition_id()))
    )
    assert max(partition_counts.values()) < partition_counts.total() / 5


@pytest.mark.usefixtures("as_if_large")
def test_merge_preview_splits_compressible_duplicates_across_tasks(spark):
    spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256m"
    )
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    skewed_key = F.expr("if(id % 2 = 0, 'hot', string(id % 999))")
    null_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in WEATHER.columns.items()
    }
    batch_df = spark.range(1_600_000, numPartitions=32).withColumns(
        null_columns | {"date": F.lit(DEFAULT_RUN_DAY), "location_key": skewed_key}
    )
    changes_df = preview_merge(batch_df.where("id < 10"), batch_df.drop("id"))
    partition_counts_df = changes_df.groupBy(F.spark_partition_id()).agg(
        F.count("action").alias("rows")
    )
    assert (
        max(count for (count,) in collect_sorted_tuples(partition_counts_df, "rows"))
        < 1_600_000 / 5
    )


@pytest.mark.usefixtures("as_if_large")
def test_feeds_sharing_a_page_url_are_split_across_tasks(spark, warehouse):
    spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256m"
    )
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    warehouse.record(
        LISTING_PAGES,
        create_df(spark, LISTING_PAGES, [{"page_id": 1, "url": "0"}]),
        "a",
    )
    feeds_df = spark.range(1_600_000, numPartitions=8).selectExpr(
        "id AS entity", "string(if(id % 2 = 0, 0, id % 999)) AS page_url"
    )
    feed_links_df = feeds.with_links(
        feeds_df, warehouse.read_log(LISTING_PAGES), "https://a.example"
    )
    partition_counts_df = feed_links_df.groupBy(
        F.spark_partition_id(), "link_count"
    ).count()
    assert (
        max(count for (count,) in collect_sorted_tuples(partition_counts_df, "count"))
        < 1_600_000 / 5
    )


def test_single_feed_load_stays_within_spark_job_budget(spark, small_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "one feed")
    try:
        load.ingest_prices(spark, small_dir, strict=True)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("one feed")) <= 26


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("listed_ids", [0, 10])
def test_get_latest_responses_prunes_run_partitions(
    spark, warehouse, monkeypatch, listed_ids
):
    monkeypatch.setattr(landing, "MAX_LISTED_IDS", listed_ids)
    for page_id, url in enumerate("aab"):
        page_df = create_df(
            spark, LISTING_PAGES, [{"page_id": page_id, "url": url, "html": "text"}]
        )
        warehouse.record(LISTING_PAGES, page_df, f"run{page_id}")
    urls_df = create_df(spark, LISTING_PAGES, [{"url": "a"}])
    latest_df = landing.get_latest_responses(
        warehouse.read_log(LISTING_PAGES), "page_id", urls_df
    )
    assert collect_sorted_tuples(latest_df, "page_id", "html") == [(1, "text")]
    assert re.search(
        r"PartitionFilters: .*= run1", get_explain_output(latest_df, "formatted")
    )
    assert "Window" not in get_explain_output(latest_df)


def test_town_filter_drops_archive_rows_without_shuffle(spark, small_dir):
    archive_df = read_table(spark, small_dir, ARCHIVE_SHEET_ROWS)
    filtered_df = archive.filter_rows_for_town(archive_df, RIO_DE_JANEIRO)
    assert "Exchange" not in get_explain_output(filtered_df)
    assert 0 < filtered_df.count() < archive_df.count() / 2


def test_partial_deduplication_runs_before_the_only_shuffle(spark, small_dir):
    for df, dedup_operator in [
        (models.silver_weather_daily(spark, small_dir), "partial_max"),
        (facts.read_weather_facts(spark, small_dir), "WindowGroupLimit"),
    ]:
        _, before_shuffle = get_explain_output(df).split("Exchange")
        assert dedup_operator in before_shuffle


def test_workbooks_are_decoded_once_and_partially_aggregated_before_shuffle(
    spark, small_dir
):
    parsed_df = downloads.parse_downloads(
        read_table(spark, small_dir, PRICE_FILES), DEFAULT_RUN_DAY
    )
    after_decoding, _ = get_explain_output(parsed_df).split("MapInArrow")
    assert "partial_avg" in after_decoding.rpartition("Exchange")[2]


def test_weather_json_is_not_reparsed_per_field(spark, small_dir):
    validated_df = validate_responses(read_table(spark, small_dir, WEATHER_RESPONSES))
    assert get_explain_output(validated_df).count("from_json") == 3


def test_filters_and_projections_are_pushed_down(spark, small_dir, warehouse):
    input_dfs = [
        read_table(spark, small_dir, table) for table in (LOCATIONS, WEATHER_RESPONSES)
    ]
    single_day_plan = get_explain_output(
        get_latest_responses_per_run(*input_dfs, [DEFAULT_RUN_DAY]), "formatted"
    )
    assert "GreaterThanOrEqual(fetched_at" in single_day_plan
    assert "IsNotNull(latitude)" in single_day_plan
    counts_plan = get_explain_output(
        by_area.approx_reporting_locations(spark, small_dir), "formatted"
    )
    assert "ReadSchema: struct<date:date,location_key:string>" in counts_plan

    warehouse.replace(WEATHER, read_table(spark, small_dir, WEATHER))
    partition = warehouse.parts_of(WEATHER, warehouse.read(WEATHER))[-1]
    partition_df = warehouse.read(WEATHER, [partition])
    assert re.search(
        f"PartitionFilters: .*{partition}",
        get_explain_output(partition_df, "formatted"),
    )
    assert partition_df.select(F.input_file_name()).distinct().count() == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "report, most_shuffles",
    [
        (archive.normalize_sheet_text, 0),
        (archive.resolve_sheet_columns, 2),
        (archive.extract_price_records, 2),
        (by_area.approx_reporting_locations, 2),
        (by_area.monthly_weather_rollup, 5),
        (by_area.wettest_days_by_state, 4),
        (by_location.dry_spells, 2),
        (by_location.fill_weather_gaps, 2),
        (by_location.rolling_weather_30d, 2),
        (by_location.temperature_anomalies, 2),
        (checks.null_key_violations, 5),
        (feeds.discover_workbook_links, 0),
        (feeds.select_new_workbooks, 6),
        (keys.orphan_weather_keys, 4),
        (prices.daily_weather_with_prices, 3),
        (prices.weekly_prices_with_weather, 5),
        (sheets.sheet_layout_drift, 3),
    ],
)
def test_reports_avoid_unscalable_operators_and_excess_shuffles(
    spark, small_dir, report, most_shuffles
):
    plan = get_explain_output(report(spark, small_dir))
    assert not re.findall(
        "Python|InArrow|InPandas|Cartesian|Broadcast|SinglePartition", plan
    )
    assert plan.count("Exchange") <= most_shuffles
