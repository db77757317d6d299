"""End-to-end tests for the daily pipeline, through the Python API and the CLI."""

import shutil

import pytest

from pumpcast import Warehouse, cli
from pumpcast.plans import daily
from pumpcast.plans.prices.limits import Limits
from pumpcast.plans.reports.by_location import dry_spells
from pumpcast.statements import load_statement
from pumpcast.tables import (
    INGESTION_STATE,
    LOCATIONS,
    PRICES,
    WEATHER,
    WEATHER_RESPONSES,
)
from tests.brute_force import PriceLoadModel
from tests.sites import MAIN_FEED, FakePriceSite, make_response_row, make_weather_body
from tests.support import (
    Stop,
    assert_same_rows,
    day,
    run_sql,
    collect_sorted_tuples,
    write_table,
)
from tests.workbooks import make_week_url, make_weekly_workbook

RUN_DATE = day("2024-01-22")


def test_summary_reflects_tables_after_weather_and_price_loads(
    spark, small_dir, data_dir
):
    reference = PriceLoadModel(small_dir)
    loads = reference.loadable(
        reference.main_feed(), reference.cutoff(reference.main_feed())
    )[:1]
    expected_tables = {
        WEATHER.name: run_sql(small_dir, load_statement("ingested_weather")),
        PRICES.name: reference.bronze_after(loads),
        INGESTION_STATE.name: reference.state_after(loads),
    }
    write_table(data_dir, WEATHER, expected_tables[WEATHER.name])
    shutil.copy(f"{small_dir}/{LOCATIONS.name}.parquet", data_dir)
    report = run_sql(data_dir, load_statement("star_check_report"))
    expected_tables |= {
        check["model"]: run_sql(data_dir, load_statement(check["model"]))
        for check in report
    }

    expected = []
    for name, rows in expected_tables.items():
        dates = {row.get(column) for row in rows for column in daily.DATE_COLUMNS} - {
            None
        }
        location_keys = {row.get("location_key") for row in rows} - {None}
        failed_checks = sum(
            check["model"] == name and not check["passed"] for check in report
        )
        date_range = min(dates, default=None), max(dates, default=None)
        expected.append(
            (name, len(rows), len(location_keys) or None, *date_range, failed_checks)
        )
    assert collect_sorted_tuples(daily.run_daily_load(spark, small_dir)) == sorted(
        expected
    )


@pytest.fixture
def landed(data_dir):
    """Write source data with the oldest week listed first, so each price run would load a new week."""
    site = FakePriceSite(data_dir)
    for week in ("2024-01-13", "2024-01-20"):
        site.publish(make_week_url(week), make_weekly_workbook(week, 5.0))
    site.land()
    response = make_response_row(
        1,
        MAIN_FEED["location_key"],
        "2024-01-22",
        make_weather_body({"2024-01-22": 30}),
    )
    write_table(data_dir, WEATHER_RESPONSES, [response])


@pytest.mark.usefixtures("landed")
def test_restart_skips_completed_jobs(spark, data_dir, target, monkeypatch):
    def raise_stop(*_args):
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(daily, "build_star", raise_stop)
        daily.run_daily_load(spark, data_dir, run_day=RUN_DATE, target=target)

    for completed_job in ("load_weather", "stage_main_feed", "publish_staged_prices"):
        monkeypatch.setattr(daily, completed_job, raise_stop)
    summary_df = daily.run_daily_load(spark, data_dir, run_day=RUN_DATE, target=target)
    assert (
        collect_sorted_tuples(summary_df, "row_count", "failed_checks") == [(1, 0)] * 7
    )


@pytest.mark.usefixtures("landed")
def test_rejected_load_does_not_block_other_jobs(spark, data_dir):
    write_table(data_dir, LOCATIONS, [{"location_key": "market"}])
    summary_df = daily.run_daily_load(spark, data_dir, run_day=RUN_DATE)
    non_empty_tables = collect_sorted_tuples(
        summary_df.filter("row_count > 0"), "table_name"
    )
    assert non_empty_tables == [
        ("bronze_prices_daily",),
        ("gold_dim_location",),
        ("ingestion_state",),
    ]


def test_cli_runs_each_job(spark, small_dir, target, monkeypatch):
    def run_cli(*args):
        return cli.main([*args, "--warehouse", target, "--run-day", "2024-03-04"])

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert run_cli("load-weather") == run_cli("daily") == cli.EXIT_RUN_REJECTED
    assert run_cli("take-over", "--upstream", small_dir) == 0
    assert_same_rows(dry_spells(spark, target), dry_spells(spark, small_dir))
    assert (
        run_cli("load-weather")
        == run_cli("load-prices", "--all-feeds", "backfill")
        == run_cli("build")
        == 0
    )
    assert (run_cli("check"), run_cli("check-gold")) == (cli.EXIT_CHECKS_FAILED, 0)
    expected = run_sql(small_dir, load_statement("ingested_weather"))
    assert_same_rows(Warehouse(spark, target).read(WEATHER), expected)


def test_limits_are_set_by_flags_and_disabled_by_default():
    def parse_limits(*flags):
        return cli.parse_arguments(["daily", "--warehouse", "w", *flags]).run.limits

    assert parse_limits() == Limits()
    assert parse_limits("--max-header-rows", "5", "--max-files", "2") == Limits(
        header_rows=5, files=2
    )
    assert parse_limits("--daily-limits", "--max-links", "off") == Limits(
        None, 8, 120, 1
    )
