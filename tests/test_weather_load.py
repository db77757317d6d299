"""Tests for validating and loading weather responses. The malformed bodies are synthetic."""

import json
import random
import re
from pathlib import Path

import pytest

from pumpcast import RejectedInput, RunRefused
from pumpcast.plans.star.models import publish_silver
from pumpcast.plans.weather import backfill, load, responses, text
from pumpcast.tables import (
    LOCATIONS,
    WEATHER,
    WEATHER_RESPONSES,
    WEATHER_STAGING,
    WEATHER_TEXT,
)
from tests.sites import place, make_response_row, make_weather_body
from tests.support import (
    utc_timestamp,
    day,
    create_df,
    collect_sorted_tuples,
    write_table,
)

RUN_DATE = day("2024-03-01")
MAX_TEMPS_BY_DATE = {"2024-02-29": 31.5, "2024-03-01": None}
VALID_BODY = make_weather_body(MAX_TEMPS_BY_DATE)

BODIES_BY_OUTCOME = {
    "ok": [
        VALID_BODY,
        f" \n{VALID_BODY}\t",
        make_weather_body({}),
        make_weather_body(MAX_TEMPS_BY_DATE, note={"time": 1}),
    ],
    "bad_json": [
        *[
            None,
            "",
            "null",
            "3",
            '"text"',
            "[]",
            f"[{VALID_BODY}]",
            "<html>",
            VALID_BODY[:-1],
        ],
        *[
            VALID_BODY + suffix
            for suffix in (
                " x",
                VALID_BODY,
                f",{VALID_BODY}",
                "]",
                "}",
                ",",
                ',{"seal":1}]',
            )
        ],
        *[
            VALID_BODY.replace("31.5", token)
            for token in ("NaN", "031.5", "warm", "31.5,")
        ],
        VALID_BODY.replace('"', "'"),
    ],
    "missing_field": [
        *["{}", '{"daily": null}', '{"daily": []}', '{"daily": "x"}', '{"seal": "x"}'],
        VALID_BODY.replace("daily", "Daily"),
        VALID_BODY.replace("time", "Time"),
        *[
            make_weather_body(MAX_TEMPS_BY_DATE, precipitation_sum=non_array)
            for non_array in (None, 1, "[1, 2]", {})
        ],
    ],
    "unequal_lengths": [
        make_weather_body(MAX_TEMPS_BY_DATE, precipitation_sum=x)
        for x in ([], [1, 2, "n/d"])
    ],
    "bad_date": [
        make_weather_body(
            MAX_TEMPS_BY_DATE,
            time=["2024-02-29", bad_date],
            precipitation_sum=precipitation,
        )
        for bad_date in (
            "2024-02-29",
            "2024-02-30",
            "2024-3-1",
            " 2024-03-01",
            20240301,
            None,
            [],
        )
        for precipitation in ([1, 2], [1, "n/d"])
    ],
    "bad_value": [
        make_weather_body(MAX_TEMPS_BY_DATE, temperature_2m_min=[bad_value, 1])
        for bad_value in ("n/d", "12.5", "NaN", "", True, [1], {"value": 1})
    ],
}


def test_classifies_and_quarantines_invalid_responses(
    spark, data_dir, target, warehouse
):
    cases = [
        (verdict, body, 200)
        for verdict, bodies in BODIES_BY_OUTCOME.items()
        for body in bodies
    ]
    cases += [
        ("no_answer", VALID_BODY, None),
        ("http_error", VALID_BODY, 400),
        ("ok", VALID_BODY, 399),
    ]
    rows = [
        make_response_row(index, "a", "2024-03-01", *case[1:])
        for index, case in enumerate(cases)
    ]
    write_table(data_dir, WEATHER_RESPONSES, rows)

    validated_df = responses.validate_weather_responses(spark, data_dir, target=target)
    verdicts = collect_sorted_tuples(validated_df, "response_id", "verdict")
    assert [(verdict, *cases[index][1:]) for index, verdict in verdicts] == cases
    rejected_df = warehouse.read(responses.REJECTED_RESPONSES)
    quarantined = [
        row[1:]
        for row in collect_sorted_tuples(
            rejected_df, "response_id", "verdict", "body", "status"
        )
    ]
    assert quarantined == [case for case in cases if case[0] != "ok"]


def expected_outcome(body: str) -> str:
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return "bad_json"
    if not isinstance(document, dict):
        return "bad_json"
    daily = document.get("daily")
    arrays = (
        [daily.get(name) for name in responses.DAILY_ARRAY_FIELDS]
        if isinstance(daily, dict)
        else [None]
    )
    if not all(isinstance(array, list) for array in arrays):
        return "missing_field"
    if len(set(map(len, arrays))) > 1:
        return "unequal_lengths"
    try:
        distinct_dates = {
            day(re.fullmatch(r"\d{4}-\d\d-\d\d", date_str)[0]) for date_str in arrays[0]
        }
    except (TypeError, ValueError):
        return "bad_date"
    if len(distinct_dates) < len(arrays[0]):
        return "bad_date"
    value_types = {type(value) for array in arrays[1:] for value in array}
    return "ok" if value_types <= {int, float, type(None)} else "bad_value"


def test_validation_matches_strict_json_parser_on_fuzzed_bodies(spark):
    rng = random.Random(2)
    fuzz_tokens = [
        *'{}[],:" \n\\-.e0',
        "",
        "null",
        "true",
        '"x"',
        '"1"',
        "[]",
        "{}",
        "NaN",
        '"a":1,',
    ]
    bodies = []
    for _ in range(20_000):
        tokens = re.findall(r'"[^"]*"|[\w.-]+|\S', VALID_BODY)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(tokens) + 1)
            tokens[position : position + rng.randint(0, 1)] = [
                rng.choice(fuzz_tokens + tokens)
            ]
        bodies.append("".join(tokens))

    rows = [
        make_response_row(index, "a", "2024-03-01", body)
        for index, body in enumerate(bodies)
    ]
    validated_df = responses.validate_responses(
        create_df(spark, WEATHER_RESPONSES, rows)
    )
    for index, verdict in collect_sorted_tuples(validated_df, "response_id", "verdict"):
        assert verdict == expected_outcome(bodies[index]), bodies[index]


@pytest.fixture
def landed(data_dir):
    """Seed four locations: `a` succeeds, `b`'s latest request fails and `c` has no response."""
    write_table(
        data_dir, LOCATIONS, [*map(place, "aabc"), place("d", None), place(None)]
    )
    base_row = {
        "location_key": "a",
        "temp_max": 1.0,
        "ingested_at": utc_timestamp("2030-01-01"),
    }
    dates = ["2024-01-01", "2024-02-29", "2024-02-29"]
    write_table(
        data_dir, WEATHER, [base_row | {"date": day(date_str)} for date_str in dates]
    )
    wide_range_body = make_weather_body(
        {"2024-02-27": 9, "2024-02-28": 30, **MAX_TEMPS_BY_DATE, "2024-03-02": 9}
    )
    response_rows = [
        make_response_row(
            1,
            "a",
            "2024-02-29 23:59:59",
            make_weather_body({"2024-02-27": 27, "2024-02-28": 28}),
        ),
        make_response_row(
            2, "a", "2024-03-01 23:30", make_weather_body({"2024-03-01": 9})
        ),
        make_response_row(3, "a", "2024-03-01 23:30", wide_range_body),
        make_response_row(4, "b", "2024-03-01 06:00", VALID_BODY),
        make_response_row(5, "b", "2024-03-01 07:00", VALID_BODY, status=500),
        *[
            make_response_row(6 + index, key, "2024-03-01", VALID_BODY)
            for index, key in enumerate(["d", None])
        ],
    ]
    write_table(data_dir, WEATHER_RESPONSES, response_rows)


def collect_max_temps(bronze_df):
    return [
        (str(date), temp_max)
        for date, temp_max in collect_sorted_tuples(bronze_df, "date", "temp_max")
    ]


@pytest.mark.usefixtures("landed")
def test_load_refreshes_lookback_window_and_is_idempotent(spark, warehouse):
    revised = [
        ("2024-02-28", 30),
        ("2024-02-29", 31.5),
        ("2024-02-29", 31.5),
        ("2024-03-01", None),
    ]
    for _ in range(2):
        assert load.load_weather(warehouse, [RUN_DATE], days_back=2).rows == 3
        assert collect_max_temps(warehouse.read(WEATHER)) == [
            ("2024-01-01", 1.0),
            *revised,
        ]
        quarantined = collect_sorted_tuples(
            warehouse.read(load.QUARANTINED_LOCATIONS), "location_key", "reason"
        )
        assert quarantined == [("b", "http_error"), ("c", "no_response")]
        assert spark.table("silver_weather_daily").count() == 4
    lineage = collect_sorted_tuples(
        warehouse.read(WEATHER_STAGING), "latitude", "source", "ingested_at"
    )
    assert lineage == [(-22.9, "open-meteo", utc_timestamp("2024-03-01 23:30"))] * 3


@pytest.mark.usefixtures("landed")
def test_replay_matches_sequential_runs(spark, data_dir, warehouse):
    for run_date in (day("2024-02-29"), RUN_DATE):
        load.load_weather(warehouse, [run_date], days_back=2)
    replayed_df = load.replay_weather_runs(spark, data_dir, days_back=2)
    assert collect_sorted_tuples(replayed_df) == collect_sorted_tuples(
        warehouse.read(WEATHER)
    )
    assert collect_max_temps(replayed_df)[1:3] == [
        ("2024-02-27", 27),
        ("2024-02-28", 30),
    ]


@pytest.mark.usefixtures("landed")
def test_backfill_inserts_missing_dates_and_skips_forecasts_and_revisions(
    spark, warehouse, target
):
    backfill.restore_missing_weather(spark, warehouse.upstream, target=target)
    assert backfill.restore_missing_weather(
        spark, warehouse.upstream, target=target
    ).isEmpty()
    inserted = [("2024-02-27", 9), ("2024-02-28", 30), ("2024-03-01", None)]
    unchanged = [("2024-01-01", 1.0), ("2024-02-29", 1.0), ("2024-02-29", 1.0)]
    assert collect_max_temps(
        warehouse.read(WEATHER).filter("location_key = 'a'")
    ) == sorted(inserted + unchanged)


@pytest.mark.usefixtures("landed")
def test_strict_failures_and_refused_runs_write_nothing(spark, data_dir, target):
    with pytest.raises(RejectedInput, match="no usable weather"):
        load.ingest_weather(
            spark, data_dir, run_day=RUN_DATE, target=target, strict=True
        )
    write_table(data_dir, LOCATIONS, [place("a", latitude=None)])
    with pytest.raises(RunRefused):
        load.ingest_weather(spark, data_dir, run_day=RUN_DATE, target=target)
    assert not Path(target).exists()


def test_rejects_text_rows_that_fail_to_cast(spark, data_dir, target, warehouse):
    valid_row = {
        "row_id": 1,
        "date": " 2024-02-29 ",
        "location_key": " a ",
        "temp_max": "-47.",
    }
    invalid_row = {
        "row_id": 2,
        "date": "2023-02-29",
        "temp_min": ".5",
        "precip_sum": "12,5",
    }
    write_table(data_dir, WEATHER_TEXT, [valid_row, invalid_row])
    with pytest.raises(RejectedInput, match="12,5"):
        text.cast_weather_text(spark, data_dir, target=target, strict=True)
    assert not Path(target).exists()

    text.cast_weather_text(spark, data_dir, target=target)
    typed_rows = collect_sorted_tuples(
        warehouse.read(text.TYPED_WEATHER), "date", "location_key", "temp_max"
    )
    assert typed_rows == [(day("2024-02-29"), " a ", -47.0)]
    rejected_rows = collect_sorted_tuples(
        warehouse.read(text.REJECTED_TEXT), "temp_min", "precip_sum", "bad_columns"
    )
    assert rejected_rows == [(".5", "12,5", "date,precip_sum")]


def test_text_load_is_idempotent_and_silver_keeps_latest_records(
    spark, data_dir, warehouse
):
    base_row = {
        "date": RUN_DATE,
        "temp_max": 1.0,
        "ingested_at": utc_timestamp("2024-03-01 12:00"),
    }
    write_table(data_dir, WEATHER, [base_row | {"location_key": key} for key in "ab"])
    incoming_records = [
        ("a", "2", "2024-03-01T13:00:00+02:00"),
        ("b", "3", "2024-03-01T13:00:00Z"),
        ("b", "3", "2024-03-01T13:00:00Z"),
        (None, "4", None),
        ("b", "warm", "2024-03-02T00:00:00Z"),
    ]
    columns = ("location_key", "temp_max", "ingested_at")
    rows = [
        {"date": str(RUN_DATE), **dict(zip(columns, record))}
        for record in incoming_records
    ]
    rows = create_df(spark, WEATHER_TEXT, rows)
    with pytest.raises(RejectedInput):
        text.load_weather_text(warehouse, rows, strict=True)
    assert not warehouse.holds(WEATHER)

    assert text.load_weather_text(warehouse, rows) == (5, 1, 3)
    assert text.load_weather_text(warehouse, rows) == (5, 1, 0)
    assert warehouse.read(WEATHER).count() == 5
    silver_rows = collect_sorted_tuples(
        publish_silver(warehouse), "location_key", "temp_max"
    )
    assert silver_rows == [(None, 4.0), ("a", 1.0), ("b", 3.0)]
