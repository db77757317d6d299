"""Tests for metrics observed during a write and the warnings based on them."""

import pytest
from pyspark.sql import functions as F

from pumpcast.operators.observed import write_with_count, write_with_metrics
from pumpcast.plans.audits.sheets import summarize_layout_usage
from pumpcast.plans.prices.archive import detect_sheet_layouts
from pumpcast.plans.prices.limits import HEADER_LIMIT
from pumpcast.sources.scratch import Scratch
from pumpcast.tables import ARCHIVE_SHEET_ROWS
from tests.support import create_df, collect_sorted_tuples
from tests.workbooks import HEADER


def test_metrics_match_written_rows(spark):
    metric_exprs = {"last": F.max("id"), "each": F.sort_array(F.collect_set("id"))}
    written_df, metrics = write_with_metrics(
        Scratch(spark).save, spark.range(3), **metric_exprs
    )
    assert (written_df.count(), metrics) == (3, {"last": 2, "each": [0, 1, 2]})


@pytest.mark.parametrize("condition", ["false", "id < 0"])
def test_count_is_zero_when_empty_at_planning_or_runtime(spark, condition):
    empty_df = (
        spark.range(5)
        .filter(condition)
        .groupBy(F.col("id") % 2)
        .count()
        .select("count")
    )
    assert write_with_count(Scratch(spark).save, empty_df)[1] == 0


def test_layout_reports_warn_about_headers_beyond_row_limit(spark, caplog):
    sheet_rows = [
        {"url": "a", "sheet_idx": n, "row_idx": 119 + n, "cells": HEADER}
        for n in (0, 1)
    ]
    df = create_df(spark, ARCHIVE_SHEET_ROWS, sheet_rows)
    assert collect_sorted_tuples(detect_sheet_layouts(df), "header_row") == [
        (119,),
        (120,),
    ]
    assert not caplog.text

    assert collect_sorted_tuples(
        detect_sheet_layouts(df, HEADER_LIMIT), "header_row"
    ) == [(None,), (119,)]
    assert collect_sorted_tuples(
        summarize_layout_usage(df, HEADER_LIMIT), "sheet_count"
    ) == [(1,)]
    assert caplog.messages == ["limits leave out 1 headers: {'header_limit': 1}"] * 2
