"""Tests for price load file selection, watermarks and restarts, using a fake three-week site."""

import logging
from pathlib import Path

import pytest

from pumpcast import RunRefused, Warehouse
from pumpcast.plans.audits.guards import run_guards
from pumpcast.plans.prices import load
from pumpcast.plans.prices.bookmarks import advance_watermarks
from pumpcast.plans.prices.feeds import PriceRunConfig
from pumpcast.plans.prices.limits import LIMIT_EXCLUSIONS, DAILY_LIMITS
from pumpcast.plans.prices.staging import SKIPPED_LINKS
from pumpcast.tables import INGESTION_STATE, PRICES, PRICES_STAGING
from tests.sites import MAIN_FEED, FakePriceSite
from tests.support import Stop, utc_timestamp, day, collect_sorted_tuples, write_table
from tests.workbooks import HEADER, make_week_url, make_weekly_workbook, make_workbook

PRICE_RUN = PriceRunConfig(day("2024-01-22"), limits=DAILY_LIMITS)
NEWEST = "2024-01-20"
MIDDLE = "2024-01-13"
OLDEST = "2024-01-06"


@pytest.fixture
def site(data_dir):
    site = FakePriceSite(data_dir)
    for week, price in {NEWEST: 6.0, MIDDLE: 5.0, OLDEST: 4.0}.items():
        site.publish(make_week_url(week), make_weekly_workbook(week, price))
    return site


def read_loaded_prices(warehouse):
    return [
        (str(week), price)
        for week, price in collect_sorted_tuples(
            warehouse.read(PRICES), "date", "price"
        )
    ]


def read_watermarks(warehouse):
    return [
        str(watermark)
        for (watermark,) in collect_sorted_tuples(
            warehouse.read(INGESTION_STATE), "last_loaded_date"
        )
    ]


def test_first_run_loads_one_workbook_and_next_run_loads_nothing(
    site, warehouse, caplog
):
    site.land()
    with caplog.at_level(logging.INFO, "pumpcast"):
        assert load.load_main_feed(warehouse, PRICE_RUN).rows == 1
    assert "3 links, cutoff 2023-10-30, 1 rows" in caplog.text
    assert load.load_main_feed(warehouse, PriceRunConfig(day("2024-01-23"))).rows == 0
    assert read_loaded_prices(warehouse) == [(NEWEST, 6.0)]
    state = collect_sorted_tuples(warehouse.read(INGESTION_STATE))
    assert state == [
        ("anp", "combustiveis_rj", day(NEWEST), utc_timestamp("2024-01-22 23:00"))
    ]


def test_uses_only_latest_download_and_reports_failed_links(site, warehouse):
    site.links.insert(0, make_week_url("2024-01-27"))
    site.publish(make_week_url(NEWEST), b"gone", status=404)
    site.land()
    load.load_main_feed(warehouse, PRICE_RUN)
    assert read_loaded_prices(warehouse) == [(MIDDLE, 5.0)]
    reasons = collect_sorted_tuples(warehouse.read(SKIPPED_LINKS), "link_pos", "reason")
    assert reasons == [(0, "not_downloaded"), (1, "http_error")]


def test_undated_link_bypasses_cutoff_and_moves_watermark_backward(site, warehouse):
    site.publish(make_week_url(OLDEST, "XLSX"), make_weekly_workbook(OLDEST, 4.5))
    site.land(bookmark=NEWEST)
    load.load_main_feed(warehouse, PRICE_RUN)
    assert (read_loaded_prices(warehouse), read_watermarks(warehouse)) == (
        [(OLDEST, 4.5)],
        [OLDEST],
    )


def test_day_first_option_parses_day_before_month(site, warehouse):
    site.publish(make_week_url(NEWEST), make_weekly_workbook("06/01/2024", 6.0))
    site.land()
    load.load_main_feed(
        warehouse,
        PriceRunConfig(PRICE_RUN.run_day, day_first=True, limits=DAILY_LIMITS),
    )
    assert read_loaded_prices(warehouse) == [(OLDEST, 6.0)]


def test_ignores_links_beyond_link_limit(spark, site, data_dir):
    site.links[:0] = [make_week_url(f"{year}-01-06") for year in range(1980, 2020)]
    site.land()
    report_df = load.ingest_prices_all_feeds(spark, data_dir, run_day=PRICE_RUN.run_day)
    assert collect_sorted_tuples(report_df, "link_count", "outcome") == [
        (43, "up_to_date")
    ]


def test_limit_exclusions_are_reported_and_load_when_limits_are_disabled(
    site, warehouse
):
    def make_sheet_rows(week):
        return [HEADER, [week, "RJ", "RIO DE JANEIRO", "ETANOL", 1.0]]

    site.publish(
        make_week_url("2023-12-30"),
        make_workbook(*[[["cover"]]] * 8, make_sheet_rows("2023-12-30")),
    )
    site.publish(
        make_week_url("2023-12-23"),
        make_workbook([[]] * 120 + make_sheet_rows("2023-12-23")),
    )
    site.links += [make_week_url(f"{year}-01-06") for year in range(1980, 2015)]
    site.publish(
        make_week_url("2023-12-16"), make_workbook(make_sheet_rows("2023-12-16"))
    )
    site.land()
    load.stage_main_feed(warehouse, PRICE_RUN)
    assert collect_sorted_tuples(
        warehouse.read(LIMIT_EXCLUSIONS), "url", "sheet_idx", "cut_by"
    ) == [
        (make_week_url("2023-12-16"), None, "link_limit"),
        (make_week_url("2023-12-23"), 0, "header_limit"),
        (make_week_url("2023-12-30"), 8, "sheet_limit"),
        (make_week_url(OLDEST), None, "file_limit"),
        (make_week_url(MIDDLE), None, "file_limit"),
    ]
    assert load.load_main_feed(warehouse, PriceRunConfig(PRICE_RUN.run_day)).rows == 6


def test_failed_listing_page_aborts_run_without_writing(spark, site, warehouse, target):
    site.land(page_status=503)
    with pytest.raises(RunRefused):
        load.load_main_feed(warehouse, PRICE_RUN)
    with pytest.raises(RunRefused):
        load.ingest_prices(spark, warehouse.upstream, target=target, strict=True)
    assert load.ingest_prices(spark, warehouse.upstream, target=target).isEmpty()
    assert not Path(target).exists()


def test_failed_guard_raises_in_strict_mode(spark, site, data_dir):
    site.land()
    assert collect_sorted_tuples(
        run_guards(spark, data_dir, strict=True), "passed"
    ) == [(True,), (True,)]
    site.land(page_status=503)
    with pytest.raises(RunRefused, match="prices load for combustiveis_rj"):
        run_guards(spark, data_dir, strict=True)


def test_restart_recovers_from_crash_before_watermark_update(
    spark, site, warehouse, monkeypatch
):
    def simulate_crash(*_args):
        raise Stop

    site.land(bookmark=OLDEST)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(load, "store_bookmarks", simulate_crash)
        load.load_all_feeds(warehouse, PriceRunConfig(PRICE_RUN.run_day))
    expected_prices = [(MIDDLE, 5.0), (NEWEST, 6.0)]
    assert (read_loaded_prices(warehouse), read_watermarks(warehouse)) == (
        expected_prices,
        [OLDEST],
    )

    restarted_warehouse = Warehouse(spark, str(warehouse.root), warehouse.upstream)
    load.load_all_feeds(restarted_warehouse, PriceRunConfig(PRICE_RUN.run_day))
    assert (
        read_loaded_prices(restarted_warehouse),
        read_watermarks(restarted_warehouse),
    ) == (expected_prices, [NEWEST])


def test_catch_up_follows_watermark_that_moves_backward(spark, site, warehouse, target):
    site.links.reverse()
    site.publish(make_week_url(NEWEST), make_weekly_workbook("2023-12-30", 3.0))
    site.land(bookmark=OLDEST)
    runs_df = load.catch_up_price_feeds(spark, warehouse.upstream, target=target)
    assert collect_sorted_tuples(runs_df, "run_no", "cutoff", "url") == [
        (1, day(OLDEST), make_week_url(MIDDLE)),
        (2, day(MIDDLE), make_week_url(NEWEST)),
        (3, day("2023-12-30"), make_week_url(OLDEST)),
    ]
    assert read_watermarks(warehouse) == [OLDEST]


@pytest.mark.parametrize("forward_only, expected", [(False, OLDEST), (True, MIDDLE)])
def test_watermark_moves_backward_unless_forward_only(
    spark, site, data_dir, forward_only, expected
):
    site.land(bookmark=MIDDLE)
    batch = [{"date": day(OLDEST), "location_key": MAIN_FEED["location_key"]}]
    write_table(data_dir, PRICES_STAGING, batch)
    state_df = advance_watermarks(spark, data_dir, forward_only=forward_only)
    assert collect_sorted_tuples(state_df, "last_loaded_date") == [(day(expected),)]
