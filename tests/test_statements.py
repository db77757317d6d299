"""Parity tests comparing each SQL-expressible job with its reference SQL statement."""

import random

import pytest

from pumpcast import tables
from pumpcast.plans.audits import guards, keys, prices, sheets, weather
from pumpcast.plans.locations import aliases
from pumpcast.plans.prices import archive, bookmarks, feeds, restore
from pumpcast.plans.prices import load as price_load
from pumpcast.plans.reports import by_area, by_location
from pumpcast.plans.reports import prices as price_reports
from pumpcast.plans.star import checks, models, staleness
from pumpcast.plans.weather import backfill, requests, responses, staged, text
from pumpcast.plans.weather import load as weather_load
from pumpcast.statements import load_statement
from tests.support import assert_same_rows, read_rows, run_sql, write_table
from tests.worlds import add_dirty_duplicates

STATEMENTS = {
    aliases.location_alias_groups: "location_alias_groups",
    archive.archive_weekly_prices: "archive_weekly_prices",
    archive.extract_price_records: "price_records",
    archive.normalize_sheet_text: "normalized_sheet_text",
    archive.resolve_sheet_columns: "sheet_columns",
    archive.weekly_prices_all_cities: "weekly_prices_all_cities",
    backfill.restore_missing_weather: "restored_weather",
    backfill.weather_backfill_requests: "weather_backfill_requests",
    bookmarks.advance_watermarks: "advanced_watermarks",
    by_area.monthly_weather_rollup: "monthly_weather_rollup",
    by_area.wettest_days_by_state: "wettest_days_by_state",
    by_location.dry_spells: "dry_spells",
    by_location.fill_weather_gaps: "gap_free_weather",
    by_location.rolling_weather_30d: "rolling_weather_30d",
    by_location.temperature_anomalies: "temperature_anomalies",
    checks.build_and_check_star: "star_check_report",
    checks.null_key_violations: "null_key_violations",
    feeds.discover_workbook_links: "workbook_links",
    feeds.resolve_feed_cutoffs: "feed_cutoffs",
    feeds.select_new_workbooks: "new_workbooks",
    guards.run_guards: "guard_report",
    keys.duplicate_key_violations: "duplicate_key_violations",
    keys.orphan_weather_keys: "orphan_weather_keys",
    models.gold_dim_date: "gold_dim_date",
    models.gold_dim_location: "gold_dim_location",
    models.gold_fct_prices_weekly: "gold_fct_prices_weekly",
    models.gold_fct_weather_daily: "gold_fct_weather_daily",
    models.refresh_fact_incrementally: "refreshed_weather_fact",
    models.silver_weather_daily: "silver_weather_daily",
    price_load.merge_prices: "merged_prices",
    price_reports.daily_weather_with_prices: "daily_weather_with_prices",
    price_reports.ethanol_gasoline_ratio: "ethanol_gasoline_ratio",
    price_reports.weekly_prices_with_weather: "weekly_prices_with_weather",
    prices.implausible_prices: "implausible_prices",
    prices.missing_price_weeks: "missing_price_weeks",
    prices.watermark_audit: "watermark_audit",
    requests.weather_requests: "weather_requests",
    responses.parse_weather_responses: "weather_response_days",
    responses.validate_weather_responses: "weather_response_verdicts",
    restore.restore_missing_prices: "restored_prices",
    sheets.price_row_losses: "price_row_losses",
    sheets.sheet_layout_drift: "sheet_layout_drift",
    sheets.unmatched_municipalities: "unmatched_municipalities",
    staged.merge_weather: "merged_weather",
    staged.weather_merge_changes: "weather_merge_changes",
    staleness.stale_gold_rows: "gold_behind_merged_silver",
    text.cast_weather_text: "typed_weather_text",
    text.ingest_weather_text: "silver_after_text_load",
    weather.implausible_weather: "implausible_weather",
    weather.weather_coverage_gaps: "weather_coverage_gaps",
    weather.weather_freshness: "weather_freshness",
    weather.weather_revisions: "weather_revisions",
    weather_load.ingest_weather: "ingested_weather",
    weather_load.replay_weather_runs: "replayed_weather",
}

# Tables that allow nulls in any column as well as duplicate rows.
UNCONSTRAINED_TABLES = (tables.LOCATIONS, tables.WEATHER, tables.PRICES)


@pytest.fixture(scope="module")
def roughened_dir(sample_dir, tmp_path_factory):
    """Return a directory of sample tables with extra duplicates and nulls injected."""
    output_dir = str(tmp_path_factory.mktemp("roughened"))
    rng = random.Random(7)
    for table in tables.SOURCE_TABLES:
        rows = read_rows(sample_dir, table)
        write_table(
            output_dir,
            table,
            add_dirty_duplicates(rows, rng) if table in UNCONSTRAINED_TABLES else rows,
        )
    return output_dir


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, roughened_dir, job):
    expected = run_sql(roughened_dir, load_statement(STATEMENTS[job]))
    assert expected
    assert_same_rows(job(spark, roughened_dir), expected)
