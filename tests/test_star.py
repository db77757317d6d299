"""Tests for building, validating and refreshing the star schema."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pumpcast import RunRefused
from pumpcast.operators.checks import build_check_report
from pumpcast.plans.daily import summarize_tables
from pumpcast.plans.star import checks, models
from pumpcast.plans.star.staleness import compare_published_models
from pumpcast.plans.upserts import upsert_batch
from pumpcast.session import clone_session
from pumpcast.tables import LOCATIONS, PRICES, WEATHER, WEATHER_STAGING
from tests.sites import place
from tests.support import (
    day,
    list_files_by_partition,
    create_df,
    collect_sorted_tuples,
    write_table,
)


@pytest.fixture
def clean(data_dir):
    write_table(data_dir, LOCATIONS, [place("a"), place("market", latitude=None)])
    dates = ["2023-12-31", "2024-02-29", "2024-02-29"]
    write_table(
        data_dir,
        WEATHER,
        [{"date": day(date_str), "location_key": "a"} for date_str in dates],
    )


@pytest.mark.usefixtures("clean")
def test_clean_data_passes_all_checks_after_rebuild(spark, warehouse):
    with pytest.raises(RunRefused):
        checks.run_star_checks(warehouse)
    models.build_star(warehouse)
    models.build_star(warehouse)
    result = checks.run_star_checks(warehouse)
    assert result.passed
    assert collect_sorted_tuples(result.report, "failures") == [(0,)] * 10
    assert spark.sql("SELECT * FROM silver_weather_daily").count() == 2
    assert collect_sorted_tuples(warehouse.read(models.DIM_DATE)) == [
        (day("2023-12-31"), 2023, 12, 31, "2023-12"),
        (day("2024-02-29"), 2024, 2, 29, "2024-02"),
    ]


def test_all_checks_fail_on_duplicate_and_null_keys(spark):
    row = {
        "date": day("2024-01-01"),
        "date_day": day("2024-01-01"),
        "location_key": "a",
    }
    invalid_dfs = {
        table.name: create_df(spark, table, [row, row, row, {}])
        for table in checks.MODELS
    }
    report_df = build_check_report(checks.build_star_checks(invalid_dfs))
    assert collect_sorted_tuples(report_df, "failures", "passed") == [(1, False)] * 10


@pytest.mark.usefixtures("clean")
def test_incremental_refresh_adds_dates_without_rewriting_other_partitions(
    spark, data_dir, target, warehouse
):
    models.build_star(warehouse)
    december_files = list_files_by_partition(target, models.FCT_WEATHER)[
        "part_month=202312"
    ]
    dates = [day("2024-02-29"), day("2024-03-01")]
    batch = [{"date": date, "location_key": "a", "temp_max": 30.0} for date in dates]
    write_table(data_dir, WEATHER_STAGING, batch)

    for _ in range(2):
        fact_df = models.refresh_fact_incrementally(spark, data_dir, target=target)
        assert collect_sorted_tuples(fact_df, "temp_max") == [(None,), (30.0,), (30.0,)]
        assert collect_sorted_tuples(warehouse.read(models.DIM_DATE), "day") == [
            (1,),
            (29,),
            (31,),
        ]
    assert (
        list_files_by_partition(target, models.FCT_WEATHER)["part_month=202312"]
        == december_files
    )


def upsert_weather_day(warehouse, date_str):
    batch_df = create_df(
        warehouse.spark, WEATHER, [{"date": day(date_str), "location_key": "a"}]
    )
    upsert_batch(warehouse, WEATHER, batch_df)


@pytest.mark.usefixtures("clean")
def test_gold_is_rebuilt_from_target_tables(spark, data_dir, target, warehouse):
    upsert_weather_day(warehouse, "2024-03-01")
    price_row = {
        "date": day("2024-03-02"),
        "location_key": "a",
        "product": "etanol",
        "price": 4.0,
    }
    upsert_batch(warehouse, PRICES, create_df(spark, PRICES, [price_row]))
    warehouse.rewrite(LOCATIONS, create_df(spark, LOCATIONS, list(map(place, "abcd"))))
    for build_model, expected_count in [
        (models.gold_fct_weather_daily, 3),
        (models.gold_dim_date, 3),
        (models.gold_dim_location, 4),
        (models.gold_fct_prices_weekly, 1),
    ]:
        assert build_model(spark, data_dir, target=target).count() == expected_count


@pytest.mark.usefixtures("clean")
def test_silver_view_stays_current_across_sessions_while_gold_goes_stale(
    spark, target, warehouse
):
    warehouse.take_over(WEATHER)
    models.build_star(warehouse)
    new_session = clone_session(spark)
    assert not new_session.catalog.tableExists("silver_weather_daily")
    models.register_star_views(new_session, target)
    upsert_weather_day(warehouse, "2024-02-28")

    for session in (spark, new_session):
        assert session.sql("SELECT * FROM silver_weather_daily").count() == 3
    assert new_session.table("gold_fct_weather_daily").count() == 2
    row_counts = dict(
        collect_sorted_tuples(summarize_tables(warehouse), "table_name", "row_count")
    )
    assert (
        row_counts["silver_weather_daily"],
        row_counts["gold_fct_weather_daily"],
    ) == (3, 2)

    mtimes_before = {path: path.stat().st_mtime_ns for path in Path(target).rglob("*")}
    stale_df = compare_published_models(new_session, target)
    assert collect_sorted_tuples(stale_df, "date", "problem") == [
        (day("2024-02-28"), "missing")
    ]
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in Path(target).rglob("*")
    }
    models.build_star(warehouse)
    assert compare_published_models(new_session, target).isEmpty()


def test_registered_view_matches_silver_dataframe(spark, small_dir):
    silver_df = models.silver_weather_daily(spark, small_dir)
    assert spark.table("silver_weather_daily").dtypes == silver_df.dtypes
    assert collect_sorted_tuples(
        spark.table("silver_weather_daily")
    ) == collect_sorted_tuples(silver_df)


def test_silver_fails_on_source_type_mismatch(spark, data_dir):
    pq.write_table(
        pa.table({"temp_max": ["warm"]}), f"{data_dir}/{WEATHER.name}.parquet"
    )
    with pytest.raises(Exception, match="temp_max"):
        models.silver_weather_daily(spark, data_dir).collect()
