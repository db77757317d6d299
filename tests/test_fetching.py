"""Tests for the fetch jobs, using fake HTTP responses instead of the network."""

import io
from functools import partial
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from pumpcast import RejectedInput
from pumpcast.plans.prices.feeds import PriceRunConfig
from pumpcast.plans.prices.fetch import decode_pages, fetch_prices
from pumpcast.plans.prices.load import load_all_feeds
from pumpcast.plans.weather.backfill import backfill_weather, weather_backfill_requests
from pumpcast.plans.weather.load import load_weather
from pumpcast.plans.weather.requests import fetch_weather
from pumpcast.sources import http
from pumpcast.tables import (
    INGESTION_STATE,
    LISTING_PAGES,
    LOCATIONS,
    PRICE_FEEDS,
    PRICES,
    WEATHER,
    WEATHER_RESPONSES,
)
from tests.sites import MAIN_FEED, place, make_weather_body
from tests.support import utc_timestamp, day, collect_sorted_tuples, write_table
from tests.workbooks import make_listing_html, make_week_url, make_weekly_workbook


def test_weather_is_fetched_once_per_location_and_rerun_retries_only_failures(
    warehouse, data_dir
):
    body = make_weather_body({"2024-03-01": 30}).encode()

    def make_transport(failing_latitude):
        def fake_get(url, _headers, timeout):
            params = dict(parse_qsl(urlsplit(url).query))
            latitude = params.pop("latitude")
            assert timeout == 30
            assert params == {
                "longitude": "-43.2",
                "daily": "temperature_2m_max,temperature_2m_min,precipitation_sum",
                "timezone": "UTC",
                "start_date": "2024-01-31",
                "end_date": "2024-03-01",
            }
            return (503, b"busy") if latitude == failing_latitude else (200, body)

        return partial(http.fetch_urls, get=fake_get)

    write_table(
        data_dir,
        LOCATIONS,
        [place("a"), place("a"), place("b", -10.5), place("c", None)],
    )
    locations_df = warehouse.read(LOCATIONS)
    now = utc_timestamp("2024-03-01 06:00")
    with pytest.raises(RejectedInput, match="503"):
        fetch_weather(warehouse, locations_df, now, transport=make_transport("-10.5"))
    retried_df = fetch_weather(
        warehouse, locations_df, now, transport=make_transport(None)
    )
    assert collect_sorted_tuples(retried_df, "location_key") == [("b",)]
    responses = collect_sorted_tuples(
        warehouse.read(WEATHER_RESPONSES), "location_key", "status"
    )
    assert responses == [("a", 200), ("b", 200), ("b", 503)]

    load_weather(warehouse, [now.date()], strict=True)
    assert collect_sorted_tuples(warehouse.read(WEATHER), "latitude", "temp_max") == [
        (-22.9, 30),
        (-10.5, 30),
    ]


def test_each_page_and_new_workbook_is_fetched_once_across_feeds(warehouse, data_dir):
    timeout_url, missing_url, valid_url, loaded_url = (
        make_week_url(f"2024-01-{end_day}") for end_day in ("27", "20", "13", "06")
    )
    content_by_url = {
        MAIN_FEED["page_url"]: make_listing_html(
            timeout_url, missing_url, valid_url, loaded_url
        ).encode(),
        valid_url: make_weekly_workbook("2024-01-13", 5.0),
    }

    def fake_get(url, headers, timeout):
        assert (headers, timeout) == ({"User-Agent": "Mozilla/5.0"}, 90)
        if url == timeout_url:
            raise TimeoutError("timed out")
        return (200, content_by_url[url]) if url in content_by_url else (404, b"")

    feeds = [
        MAIN_FEED | overrides
        for overrides in ({}, {"entity": "b"}, {"entity": "c", "page_url": "c"})
    ]
    watermarks = [day("2024-01-06"), day("2024-01-20")]
    write_table(data_dir, PRICE_FEEDS, feeds)
    state = [
        feed | {"last_loaded_date": watermark}
        for feed, watermark in zip(feeds, watermarks)
    ]
    write_table(data_dir, INGESTION_STATE, state)
    config = PriceRunConfig(day("2024-01-29"))

    def run_fetch():
        input_dfs = warehouse.read(PRICE_FEEDS), warehouse.read(INGESTION_STATE)
        return fetch_prices(
            warehouse,
            *input_dfs,
            config,
            transport=partial(http.fetch_urls, get=fake_get),
        )

    downloads = collect_sorted_tuples(run_fetch(), "url", "status", "error")
    assert downloads == [
        (valid_url, 200, None),
        (missing_url, 404, None),
        (timeout_url, None, "TimeoutError: timed out"),
    ]
    assert collect_sorted_tuples(warehouse.read(LISTING_PAGES), "status") == [
        (200,),
        (404,),
    ]
    assert collect_sorted_tuples(run_fetch(), "url") == [(missing_url,), (timeout_url,)]

    load_all_feeds(warehouse, config)
    assert collect_sorted_tuples(warehouse.read(PRICES), "date", "price") == [
        (day("2024-01-13"), 5.0)
    ]


def test_backfill_fetches_and_fills_missing_dates(spark, warehouse, data_dir):
    def fake_get(url, _headers, _timeout):
        params = dict(parse_qsl(urlsplit(url).query))
        start_date = day(params["start_date"])
        end_date = day(params["end_date"])
        requested_dates = [
            str(date) for date in january_dates if start_date <= date <= end_date
        ]
        return 200, make_weather_body(dict.fromkeys(requested_dates, 2)).encode()

    january_dates = [day(f"2024-01-{day_of_month:02}") for day_of_month in range(1, 32)]
    missing_days = (2, 10, 19)
    weather_rows = [
        {"date": date, "location_key": "a", "temp_max": 1.0} for date in january_dates
    ]
    write_table(
        data_dir,
        WEATHER,
        [row for row in weather_rows if row["date"].day not in missing_days],
    )
    write_table(data_dir, LOCATIONS, [place("a")])
    date_ranges = collect_sorted_tuples(
        weather_backfill_requests(spark, data_dir), "start_date", "end_date"
    )
    assert date_ranges == [("2024-01-02", "2024-01-10"), ("2024-01-19", "2024-01-19")]

    backfill_weather(
        warehouse,
        utc_timestamp("2024-03-04"),
        transport=partial(http.fetch_urls, get=fake_get),
    )
    max_temps = collect_sorted_tuples(warehouse.read(WEATHER), "date", "temp_max")
    assert max_temps == [
        (date, 1 + (date.day in missing_days)) for date in january_dates
    ]
    assert warehouse.read(WEATHER_RESPONSES).isEmpty()


def test_decodes_pages_using_declared_charset(spark):
    cases = [
        ("preços".encode(), "text/html; charset=utf-8", "preços"),
        (b"pre\xe7os", 'text/html;Charset = "ISO-8859-1"; x=1', "preços"),
        (b"pre\xe7os\x80", "text/html", "preços\x80"),
        (b"pre\xe7os", None, "preços"),
        (b"\x80", "text/html; charset='windows-1252'", "€"),
        ("preços".encode("utf-16"), "text/html; charset=UTF-16", "preços"),
        (b"pre\xe7os \xf0\x9f\x98", "text/html; charset=UTF-8", "pre\ufffdos \ufffd"),
        ("preços".encode(), "text/html; charset=unheard-of", "preços"),
        ("preços".encode(), "text/html; charset=hex", "preços"),
        (None, "text/html", None),
    ]
    responses_df = spark.createDataFrame(
        cases, "content binary, content_type string, text string"
    )
    assert all(row.html == row.text for row in decode_pages(responses_df).collect())


def test_http_get_forwards_request_options_and_returns_error_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (
            request.full_url == "https://site.example/pre%C3%A7os%20da%20semana?a=1%2C2"
        )
        assert (request.get_header("User-agent"), timeout) == ("test", 5)
        headers = {"Content-Type": "text/plain"}
        raise HTTPError(
            request.full_url, 404, "Not Found", headers, io.BytesIO(b"gone")
        )

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    url = "https://site.example/preços da semana?a=1%2C2"
    assert http.http_get(url, {"User-Agent": "test"}, 5) == (404, b"gone", "text/plain")
    with pytest.raises(ValueError, match="not an HTTP url"):
        http.http_get("file:///some/file", {}, 5)
