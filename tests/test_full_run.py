"""End-to-end tests from HTTP fetch to star schema, using a fake transport."""

from functools import partial

import pytest

from pumpcast import RejectedInput
from pumpcast.plans.full_run import fetch_and_load_day
from pumpcast.plans.prices.feeds import PriceRunConfig
from pumpcast.plans.prices.fetch import REJECTED_PAGES
from pumpcast.plans.star.models import FCT_WEATHER
from pumpcast.sources.http import fetch_urls
from pumpcast.tables import (
    INGESTION_STATE,
    LISTING_PAGES,
    LOCATIONS,
    PRICE_FEEDS,
    PRICE_FILES,
    PRICES,
    WEATHER,
    WEATHER_RESPONSES,
)
from tests.sites import MAIN_FEED, place, make_weather_body
from tests.support import day, collect_sorted_tuples, write_table
from tests.workbooks import make_listing_html, make_week_url, make_weekly_workbook

PRICE_RUN = PriceRunConfig(day("2024-01-22"))
PAGE_URL = MAIN_FEED["page_url"]
NEWER = make_week_url("2024-01-20").replace("/f/", "/preços/")
OLDER = make_week_url("2024-01-13")


def make_fake_transport(**overrides):
    """Build a fake transport. `overrides` maps an endpoint to its body, or to None to time out."""
    weather_body = make_weather_body({"2024-01-21": 30, "2024-01-22": 31}).encode()
    responses = {
        "a": ("latitude=-22.9", weather_body),
        "b": ("latitude=-10.5", weather_body),
        "page": (PAGE_URL, make_listing_html(NEWER, OLDER).encode("iso-8859-1")),
        "newer": (NEWER, make_weekly_workbook("2024-01-20", 6.0)),
        "older": (OLDER, make_weekly_workbook("2024-01-13", 5.0)),
    }

    def get(url, _headers, _timeout):
        (name,) = [name for name, (url_part, _) in responses.items() if url_part in url]
        content = overrides.get(name, responses[name][1])
        if content is None:
            raise TimeoutError("timed out")
        return 200, content, "text/html; charset=iso-8859-1"

    return partial(fetch_urls, get=get, connections=2)


@pytest.fixture(autouse=True)
def tables(data_dir):
    write_table(data_dir, LOCATIONS, [place("a"), place("b", -10.5), place("b", -11.0)])
    write_table(
        data_dir, WEATHER, [{"date": day("2024-01-21"), "location_key": "a"}] * 2
    )
    write_table(data_dir, PRICE_FEEDS, [MAIN_FEED])


def test_rerun_refetches_only_invalid_responses_and_loads_them(warehouse):
    flaky_transport = make_fake_transport(b=b"<html>busy</html>", older=b"cut short")
    first_run = fetch_and_load_day(warehouse, PRICE_RUN, transport=flaky_transport)
    assert not first_run.refused
    assert [check.model for check in first_run.checks.failed] == ["gold_dim_location"]
    assert collect_sorted_tuples(first_run.calls) == [
        ("listing", PAGE_URL, 200, 0, 0),
        ("weather", "a", 200, 1, 1),
        ("weather", "b", 200, 0, 0),
        ("workbook", OLDER, 200, 0, 0),
        ("workbook", NEWER, 200, 1, 0),
    ]

    fetch_and_load_day(warehouse, PRICE_RUN, transport=make_fake_transport())
    assert collect_sorted_tuples(warehouse.read(WEATHER_RESPONSES), "location_key") == [
        ("a",),
        ("b",),
        ("b",),
    ]
    assert collect_sorted_tuples(warehouse.read(PRICE_FILES), "url") == [
        (OLDER,),
        (OLDER,),
        (NEWER,),
    ]
    assert warehouse.read(LISTING_PAGES).count() == 1
    assert collect_sorted_tuples(warehouse.read(PRICES), "price") == [(5.0,), (6.0,)]
    assert collect_sorted_tuples(
        warehouse.read(INGESTION_STATE), "last_loaded_date"
    ) == [(day("2024-01-20"),)]
    assert warehouse.read(FCT_WEATHER).count() == 4


def test_strict_run_fails_before_bronze_and_non_strict_run_skips_refused_load(
    warehouse,
):
    failing_transport = make_fake_transport(b=None, page=None)
    with pytest.raises(RejectedInput):
        fetch_and_load_day(
            warehouse, PRICE_RUN, transport=failing_transport, strict=True
        )
    assert not warehouse.holds(WEATHER) and not warehouse.holds(PRICES)
    errors = collect_sorted_tuples(
        warehouse.read(WEATHER_RESPONSES), "location_key", "error"
    )
    assert errors == [("a", None), ("b", "TimeoutError: timed out")]

    result = fetch_and_load_day(warehouse, PRICE_RUN, transport=failing_transport)
    assert list(result.refused) == ["prices"]
    rejected_pages = collect_sorted_tuples(
        warehouse.read(REJECTED_PAGES), "reason", "error"
    )
    assert rejected_pages == [("no_answer", "TimeoutError: timed out")]
    assert warehouse.read(FCT_WEATHER).count() == 2
