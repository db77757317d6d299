"""Compare the workbook-decoding jobs with brute-force references, since SQL cannot express them."""

from operator import itemgetter
from statistics import fmean

import pytest

from pumpcast import Warehouse
from pumpcast.plans.audits.limits import find_prices_excluded_by_limits
from pumpcast.plans.audits.prices import find_reissued_workbook_prices
from pumpcast.plans.prices import downloads, load
from pumpcast.plans.prices.restore import restore_missing_prices
from pumpcast.tables import INGESTION_STATE, PRICES
from tests import brute_force
from tests.support import assert_same_rows, collect_dicts, read_rows
from tests.worlds import write_price_source_tables


@pytest.fixture(scope="module", params=["built", "sample"])
def site_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    source_dir = str(tmp_path_factory.mktemp("site"))
    write_price_source_tables(source_dir)
    return source_dir


@pytest.fixture(scope="module")
def world(site_dir):
    return brute_force.PriceLoadModel(site_dir)


def test_read_workbook_rows(spark, site_dir, world):
    actual_df = downloads.read_workbook_rows(spark, site_dir)
    assert_same_rows(actual_df, brute_force.workbook_rows(world.files))


def test_parse_price_workbooks(spark, site_dir, world):
    expected = [
        {"file_id": file["file_id"], **row}
        for file in world.files
        for row in brute_force.parse_price_file(file)[2]
    ]
    assert_same_rows(downloads.parse_price_workbooks(spark, site_dir), expected)


def test_triage_price_files(spark, site_dir, world):
    expected = []
    for file in world.files:
        outcome, sheet_idx, rows = brute_force.parse_price_file(file)
        parse_result = {
            "outcome": outcome,
            "sheet_idx": sheet_idx,
            "row_count": len(rows),
        }
        expected.append(
            {"file_id": file["file_id"], "url": file["url"], **parse_result}
        )
    assert_same_rows(downloads.triage_price_files(spark, site_dir), expected)


def test_find_reissued_workbook_prices(spark, site_dir, world):
    assert_same_rows(find_reissued_workbook_prices(spark, site_dir), world.reissues())


def test_ingest_prices(spark, site_dir, world, target):
    feed = world.main_feed()
    batches = world.loadable(feed, world.cutoff(feed))[:1]
    bronze_df = load.ingest_prices(spark, site_dir, target=target)
    assert_same_rows(bronze_df, world.bronze_after(batches))
    state_df = Warehouse(spark, target, site_dir).read(INGESTION_STATE)
    assert_same_rows(state_df, world.state_after(batches))


def test_resume_price_load_matches_uninterrupted_run(spark, site_dir, world, target):
    feed = world.main_feed()
    batches = world.loadable(feed, world.cutoff(feed))[:1]
    state_df = load.resume_price_load(spark, site_dir, target=target)
    assert_same_rows(state_df, world.state_after(batches))
    assert_same_rows(
        Warehouse(spark, target, site_dir).read(PRICES), world.bronze_after(batches)
    )


def test_ingest_prices_all_feeds(spark, site_dir, world, target):
    expected, batches = [], []
    for feed in sorted(world.feeds, key=itemgetter("entity")):
        cutoff = world.cutoff(feed)
        link_count = len(world.links(feed))
        no_load_outcome = (
            "nothing_loadable" if world.candidates(feed, cutoff) else "up_to_date"
        )
        report = {"entity": feed["entity"], "cutoff": cutoff, "link_count": link_count}
        report |= {
            "outcome": no_load_outcome if link_count else "no_links",
            "rows_loaded": 0,
        }
        report |= dict.fromkeys(["url", "mean_price", "new_watermark"])
        for batch in world.loadable(feed, cutoff)[:1]:
            batches.append(batch)
            report |= {
                "outcome": "loaded",
                "url": batch["url"],
                "rows_loaded": len(batch["rows"]),
            }
            report["mean_price"] = fmean(row["price"] for row in batch["rows"])
            report["new_watermark"] = batch["mark"]
        expected.append(report)

    assert_same_rows(
        load.ingest_prices_all_feeds(spark, site_dir, target=target), expected
    )
    target_warehouse = Warehouse(spark, target)
    assert_same_rows(target_warehouse.read(PRICES), world.bronze_after(batches))
    assert_same_rows(target_warehouse.read(INGESTION_STATE), world.state_after(batches))


def test_backfill_prices(spark, site_dir, world, target):
    batches = [
        batch
        for feed in world.feeds
        for batch in world.loadable(feed, world.cutoff(feed))
    ]
    bronze_df = load.backfill_prices(spark, site_dir, target=target)
    batches_by_priority = sorted(batches, key=itemgetter("link_pos", "entity"))
    assert_same_rows(bronze_df, world.bronze_after(batches_by_priority))
    state_df = Warehouse(spark, target).read(INGESTION_STATE)
    assert_same_rows(
        state_df, world.state_after(sorted(batches, key=itemgetter("mark")))
    )


def test_catch_up_price_feeds(spark, site_dir, world, target):
    runs = [run for feed in world.feeds for run in world.runs(feed)]
    expected = [
        {name: run[name] for name in ("entity", "run_no", "cutoff", "url")}
        | {"rows_loaded": len(run["rows"]), "new_watermark": run["mark"]}
        for run in runs
    ]
    assert_same_rows(
        load.catch_up_price_feeds(spark, site_dir, target=target), expected
    )
    target_warehouse = Warehouse(spark, target)
    runs_latest_first = sorted(runs, key=lambda run: (-run["run_no"], run["entity"]))
    assert_same_rows(
        target_warehouse.read(PRICES), world.bronze_after(runs_latest_first)
    )
    assert_same_rows(target_warehouse.read(INGESTION_STATE), world.state_after(runs))


def test_restore_missing_prices_is_insert_only_and_idempotent(spark, small_dir, target):
    inserted_rows = collect_dicts(
        restore_missing_prices(spark, small_dir, target=target).drop("url")
    )
    assert inserted_rows
    assert restore_missing_prices(spark, small_dir, target=target).isEmpty()
    assert_same_rows(
        Warehouse(spark, target).read(PRICES),
        read_rows(small_dir, PRICES) + inserted_rows,
    )


def test_find_prices_excluded_by_limits(spark, site_dir, world):
    unlimited_model = brute_force.PriceLoadModel(site_dir, limited=False)
    expected = []
    for feed in world.feeds:
        loaded_urls = [
            batch["url"] for batch in world.loadable(feed, world.cutoff(feed))[:1]
        ]
        for position, url in unlimited_model.candidates(feed, world.cutoff(feed)):
            _, sheet_idx, rows = unlimited_model.attempt(feed, url)
            for row in rows:
                header_row = unlimited_model.header_row(url, sheet_idx)
                exceeded = {
                    "link": position >= 40,
                    "sheet": sheet_idx >= 8,
                    "header": header_row >= 120,
                }
                exceeded["file"] = url not in loaded_urls
                expected.append(
                    dict(
                        entity=feed["entity"],
                        link_pos=position,
                        url=url,
                        sheet_idx=sheet_idx,
                    )
                    | {name: row[name] for name in ("date", "product", "price")}
                    | {"header_row": header_row}
                    | {
                        "cut_by": next(
                            (f"{limit}_limit" for limit in exceeded if exceeded[limit]),
                            None,
                        )
                    }
                )
    assert_same_rows(find_prices_excluded_by_limits(spark, site_dir), expected)


def test_skipped_price_links(spark, site_dir):
    unlimited_model = brute_force.PriceLoadModel(site_dir, limited=False)
    expected = [
        {"entity": feed["entity"], "link_pos": position, "url": url, "reason": reason}
        for feed in unlimited_model.feeds
        for position, url in unlimited_model.candidates(
            feed, unlimited_model.cutoff(feed)
        )
        if (reason := unlimited_model.attempt(feed, url)[0]) != "ok"
    ]
    assert_same_rows(load.skipped_price_links(spark, site_dir), expected)
