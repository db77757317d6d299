"""Tests for price table detection across synthetic workbook layouts, parsed in a single job."""

import pytest

from pumpcast.plans.audits.sheets import UNPARSED_ROWS, price_row_losses
from pumpcast.plans.prices import downloads
from pumpcast.plans.prices.archive import (
    WORKBOOKS_WITHOUT_PRICES,
    archive_weekly_prices,
)
from pumpcast.plans.prices.limits import DAILY_LIMITS
from pumpcast.plans.prices.sheets import RIO_DE_JANEIRO, Town
from pumpcast.sources.workbooks import CELLS_PER_BLOCK
from pumpcast.tables import ARCHIVE_SHEET_ROWS, PRICE_FILES
from tests.support import (
    utc_timestamp,
    day,
    create_df,
    collect_sorted_tuples,
    write_table,
)
from tests.workbooks import HEADER, make_workbook

START = "2024-01-07"
END = "2024-01-13"
RUN_DAY = "2024-01-22"
RIO = "RIO DE JANEIRO"
BASE_HEADERS = ["DATA INICIAL", "DATA FINAL", "ESTADO", "MUNICÍPIO", "PRODUTO"]
PRICE_SHEET = [
    [*BASE_HEADERS, "PREÇO MÍNIMO REVENDA", "\tPREÇO MÉDIO REVENDA"],
    [START, END, " rj ", "Rio de Janeiro", "GASOLINA COMUM", "1.0", "5.5"],
    [START, END, "RJ", RIO, "GASOLINA ADITIVADA", "1.0", "6.0"],
    [START, END, "RJ", RIO, "ETANOL HIDRATADO", "1.0", "4.25"],
    [START, END, "RJ", RIO, "ETANOL HIDRATADO", "1.0", "4,75"],
    [START, None, "RJ", RIO, "ETANOL HIDRATADO", "1.0", "9.0"],
    [START, END, "RJ", RIO, "GLP", "1.0", "99.0"],
    [START, END, "RJ", "NITERÓI", "GASOLINA COMUM", "1.0", "7.0"],
    [START, END, RIO, RIO, "GASOLINA COMUM", "1.0", "8.0"],
]
SECOND_PRICE_SHEET = [
    HEADER,
    [END, "RJ", RIO, "GASOLINA", "3.0"],
    [END, "RJ", "MACAÉ", "GASOLINA", "2.0"],
]
COVER_SHEET = [["Boletim semanal"]]
BLOCK_ROWS = CELLS_PER_BLOCK // len(PRICE_SHEET[0])


def sheet_without_columns(*columns):
    return [
        [cell for index, cell in enumerate(row) if index not in columns]
        for row in PRICE_SHEET
    ]


def prices(sheet, week, gasoline, ethanol=None):
    price_by_fuel = {"etanol": ethanol, "gasolina": gasoline}
    return [
        ("ok", sheet, day(week), fuel, price)
        for fuel, price in price_by_fuel.items()
        if price
    ]


def skipped(outcome):
    return [(outcome, None, None, None, None)]


LAYOUT_CASES = {
    "first usable sheet": (
        [COVER_SHEET, [*COVER_SHEET, [], *PRICE_SHEET], SECOND_PRICE_SHEET],
        prices(1, END, 5.75, 4.25),
    ),
    "no end date": ([sheet_without_columns(1)], prices(0, START, 5.75, 6.625)),
    "no date at all": ([sheet_without_columns(0, 1)], prices(0, RUN_DAY, 5.75, 6.625)),
    "no mean price": ([sheet_without_columns(6)], prices(0, END, 1.0, 1.0)),
    "header in row 119": ([[[]] * 119 + PRICE_SHEET], prices(0, END, 5.75, 4.25)),
    "header in row 120": ([[[]] * 120 + PRICE_SHEET], skipped("no_header")),
    "title taken as header": (
        [
            [["Preços por estado, município e produto"], *PRICE_SHEET],
            SECOND_PRICE_SHEET,
        ],
        prices(1, END, 3.0),
    ),
    "prices above the header": (
        [[PRICE_SHEET[1], PRICE_SHEET[0], PRICE_SHEET[2]]],
        prices(0, END, 6.0),
    ),
    "ninth sheet": ([COVER_SHEET] * 8 + [PRICE_SHEET], skipped("no_header")),
    "no price column": (
        [COVER_SHEET, sheet_without_columns(5, 6)],
        skipped("missing_column"),
    ),
    "header alone": (
        [sheet_without_columns(5, 6), PRICE_SHEET[:1]],
        skipped("no_rows"),
    ),
    "no cells": ([[]], skipped("no_header")),
    "several blocks": (
        [
            PRICE_SHEET[:1]
            + PRICE_SHEET[1:2] * BLOCK_ROWS
            + PRICE_SHEET[2:3] * BLOCK_ROWS
        ],
        prices(0, END, 5.75),
    ),
}


def make_download_row(file_id, content, status=200):
    metadata = {
        "file_id": file_id,
        "url": str(file_id),
        "fetched_at": utc_timestamp("2024-01-22 06:00"),
    }
    return metadata | {"status": status, "content": content}


@pytest.fixture(scope="module")
def parsed(spark):
    files = [
        make_download_row(index, make_workbook(*sheets))
        for index, (sheets, _) in enumerate(LAYOUT_CASES.values())
    ]
    files = create_df(spark, PRICE_FILES, files)
    parsed_df = downloads.parse_downloads(
        files, day(RUN_DAY), RIO_DE_JANEIRO, DAILY_LIMITS
    )
    return collect_sorted_tuples(
        parsed_df, "file_id", "outcome", "sheet_idx", "date", "product", "price"
    )


@pytest.mark.parametrize("layout", LAYOUT_CASES)
def test_parses_workbook_layout(parsed, layout):
    file_id = list(LAYOUT_CASES).index(layout)
    assert [row[1:] for row in parsed if row[0] == file_id] == LAYOUT_CASES[layout][1]


def test_uses_first_matching_sheet_per_municipality(spark):
    files_df = create_df(
        spark,
        PRICE_FILES,
        [make_download_row(1, make_workbook(PRICE_SHEET, SECOND_PRICE_SHEET))],
    )
    parsed_df = downloads.parse_downloads(files_df, day(RUN_DAY)).filter("state = 'RJ'")
    actual = collect_sorted_tuples(
        parsed_df.filter("product = 'gasolina'"), "municipality", "sheet_idx", "price"
    )
    assert actual == [("MACAÉ", 1, 2.0), ("NITERÓI", 0, 7.0), (RIO, 0, 5.75)]


def test_quarantines_files_without_prices_with_reason(
    spark, data_dir, target, warehouse
):
    workbook = make_workbook(PRICE_SHEET)
    files = [
        make_download_row(1, workbook),
        make_download_row(2, workbook, 404),
        make_download_row(3, workbook, None),
        make_download_row(4, None),
    ]
    write_table(
        data_dir,
        PRICE_FILES,
        [*files, make_download_row(5, make_workbook(SECOND_PRICE_SHEET))],
    )
    town = Town("RJ", "NITERÓI", "niteroi")
    prices_df = downloads.parse_price_workbooks(
        spark, data_dir, town=town, target=target
    )
    assert collect_sorted_tuples(prices_df, "file_id", "location_key", "price") == [
        (1, "niteroi", 7.0)
    ]
    reasons = collect_sorted_tuples(
        warehouse.read(downloads.SKIPPED_FILES), "file_id", "outcome"
    )
    assert reasons == [
        (2, "http_error"),
        (3, "no_answer"),
        (4, "unreadable"),
        (5, "no_rows"),
    ]


def test_archive_reports_unusable_workbooks_and_unparsed_rows(
    spark, data_dir, target, warehouse
):
    sheets = {
        ("good", 0): PRICE_SHEET,
        ("good", 1): SECOND_PRICE_SHEET,
        ("ninth", 8): SECOND_PRICE_SHEET,
        ("cover", 0): COVER_SHEET,
    }
    rows = [
        {
            "url": url,
            "sheet_idx": sheet_idx,
            "sheet_name": "x",
            "row_idx": row_idx,
            "cells": cells,
        }
        for (url, sheet_idx), sheet_rows in sheets.items()
        for row_idx, cells in enumerate(sheet_rows)
    ]
    write_table(data_dir, ARCHIVE_SHEET_ROWS, rows)

    history_df = archive_weekly_prices(spark, data_dir, target=target)
    assert collect_sorted_tuples(history_df, "url", "price", "row_count") == [
        ("good", 4.25, 1),
        ("good", 5.75, 2),
    ]
    assert collect_sorted_tuples(warehouse.read(WORKBOOKS_WITHOUT_PRICES)) == [
        ("cover",),
        ("ninth",),
    ]

    price_row_losses(spark, data_dir, target=target)
    unparsed = collect_sorted_tuples(
        warehouse.read(UNPARSED_ROWS), "row_idx", "cells", "reason"
    )
    assert unparsed == [
        (4, PRICE_SHEET[4], "bad_price"),
        (5, PRICE_SHEET[5], "bad_date"),
    ]
