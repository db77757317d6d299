"""Tests for the accuracy of the approximate reports against exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from pumpcast.plans.reports import by_area
from pumpcast.statements import load_statement
from pumpcast.tables import MEASURES, WEATHER
from tests.support import collect_dicts, read_rows, run_sql, collect_sorted_tuples


def test_quantile_rank_error_is_within_one_percent(spark, history_dir):
    areas = run_sql(history_dir, load_statement("location_areas"))
    state_by_location = {row["location_key"]: row["state"] for row in areas}
    values_by_group = defaultdict(list)
    for fact in run_sql(history_dir, load_statement("weather_facts")):
        for measure in MEASURES:
            if fact[measure] is not None:
                key = (
                    state_by_location.get(fact["location_key"]),
                    f"{fact['date']:%Y-%m}",
                    measure,
                )
                values_by_group[key].append(fact[measure])

    for row in collect_dicts(by_area.approx_weather_quantiles(spark, history_dir)):
        values = np.array(
            values_by_group.pop((row["state"], row["year_month"], row["measure"]))
        )
        assert row["value_count"] == len(values)
        for name, quantile in by_area.QUANTILES.items():
            assert (values < row[name]).mean() <= quantile + 0.01
            assert (values <= row[name]).mean() >= quantile - 0.01
    assert not values_by_group


def test_distinct_location_counts_are_within_five_percent(spark, history_dir):
    row_counts = Counter()
    locations_by_date = defaultdict(set)
    for row in read_rows(history_dir, WEATHER):
        if None not in (row["date"], row["location_key"]):
            row_counts[row["date"]] += 1
            locations_by_date[row["date"]].add(row["location_key"])

    def approx_location_count(*dates):
        return pytest.approx(
            len(set().union(*[locations_by_date[date] for date in dates])),
            rel=0.05,
            abs=1,
        )

    assert collect_sorted_tuples(
        by_area.approx_reporting_locations(spark, history_dir)
    ) == [
        (
            date,
            row_counts[date],
            approx_location_count(date),
            approx_location_count(*[date - timedelta(lag) for lag in range(31)]),
        )
        for date in sorted(row_counts)
    ]


def test_sketches_stay_accurate_at_high_cardinality(spark):
    bronze_df = spark.range(300_000).selectExpr(
        "date_add(DATE '2024-01-01', 30 * CAST(id DIV 100000 AS int)) AS date",
        "CAST(id - 50000 * (id DIV 100000) AS string) AS location_key",
    )
    actual = [
        row[2:]
        for row in collect_sorted_tuples(
            by_area.estimate_reporting_locations(bronze_df)
        )
    ]
    rolling_counts = (100_000, 150_000, 150_000)
    assert actual == [
        pytest.approx((100_000, rolling_count), rel=0.05)
        for rolling_count in rolling_counts
    ]
