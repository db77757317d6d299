"""Tests for XLSX parsing. The XML is handwritten and any corruption in it is synthetic."""

import tracemalloc
from pathlib import Path

import pytest

from pumpcast import Warehouse
from pumpcast.functions.headers import make_header_predicate, is_header_like
from pumpcast.plans.prices.downloads import (
    UNREADABLE_FILES,
    parse_downloads,
    extract_workbook_rows,
)
from pumpcast.sources import xlsx
from pumpcast.sources.workbooks import read_workbook_folder
from pumpcast.tables import ARCHIVE_SHEET_ROWS, PRICE_FILES
from tests.support import day, create_df, read_rows, collect_sorted_tuples
from tests.workbooks import (
    HEADER,
    SPREADSHEET_NS,
    make_weekly_workbook,
    make_workbook,
    make_workbook_parts,
    zip_parts,
)

STYLES = r"""
    <numFmts>
        <numFmt numFmtId="164" formatCode="[$-416]d\-mmm\-yy;@"/>
        <numFmt numFmtId="165" formatCode="0.00 &quot;por dia&quot;;[Red]\-0.00"/>
    </numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""


def read_sheets(content: bytes) -> list:
    def to_dense(cells):
        return list(map(dict(cells).get, range(cells[-1][0] + 1)))

    sheets = xlsx.read_sheets(content)
    return [
        (name, [(row_idx, to_dense(cells)) for row_idx, cells in rows])
        for name, rows in sheets
    ]


def parse_first_sheet(rows_xml: str, **parts) -> list:
    return read_sheets(zip_parts(make_workbook_parts(rows_xml, **parts)))[0][1]


@pytest.mark.parametrize("stream_from_bytes", [0, xlsx.STREAM_FROM_BYTES])
def test_preserves_positions_of_sparse_rows_and_cells(monkeypatch, stream_from_bytes):
    monkeypatch.setattr(xlsx, "STREAM_FROM_BYTES", stream_from_bytes)
    rows_xml = """
        <row r="2"><c r="A2" s="1"/></row>
        <row r="4"><c r="B4"><v>1.50</v></c><c><v>2</v></c><c r="F4"/></row>
        <row><c r="AB5"><v>1E-3</v></c></row>"""
    assert parse_first_sheet(rows_xml) == [
        (3, [None, "1.50", "2"]),
        (4, [None] * 27 + ["1E-3"]),
    ]


def test_preserves_text_and_concatenates_rich_text_runs():
    shared_strings = """
        <si><t xml:space="preserve"> a &amp; b </t></si>
        <si><r><t>Pre</t></r><r><rPr><b/></rPr><t>ço</t></r><rPh><t>hint</t></rPh></si>
        <si><t/></si>"""
    rows_xml = """<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c>
        <c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c></row>"""
    assert parse_first_sheet(rows_xml, strings=shared_strings) == [
        (0, [" a & b ", "Preço", "", "inline"])
    ]


def test_formulas_return_cached_values():
    rows_xml = """<row><c><f>1+1</f><v>2</v></c><c t="str"><f>A9</f><v>RJ</v></c><c><f>B9</f></c>
        <c t="e"><f>1/0</f><v>#DIV/0!</v></c><c t="b"><v>1</v></c></row>"""
    assert parse_first_sheet(rows_xml) == [(0, ["2", "RJ", None, "#DIV/0!", "TRUE"])]


def test_converts_only_date_formatted_numbers_to_dates():
    cells_xml = "".join(f'<c s="{style}"><v>45304.75</v></c>' for style in range(4))
    cells_xml += '<c t="d"><v>2024-01-13T10:00:00</v></c><c s="1"><v>1</v></c><c s="1"><v>1e99</v></c>'
    ((_, values),) = parse_first_sheet(f"<row>{cells_xml}</row>", styles=STYLES)
    assert values[:4] == ["45304.75", "2024-01-13", "2024-01-13", "45304.75"]
    assert values[4:] == ["2024-01-13", "1900-01-01", "1e99"]


def test_supports_1904_date_system():
    rows_xml = '<row><c s="1"><v>43842</v></c></row>'
    settings = '<workbookPr date1904="true"/>'
    assert parse_first_sheet(rows_xml, styles=STYLES, settings=settings) == [
        (0, ["2024-01-13"])
    ]


def test_time_and_currency_formats_are_not_dates():
    assert all(map(xlsx.shows_date, ["DD/MM/YYYY", "mmm", "yyyy-mm-dd hh:mm"]))
    assert not any(
        map(xlsx.shows_date, ["General", "h:mm", "[h]:mm", '"R$ médio" 0', r"0\m"])
    )


def test_supports_strict_ooxml_namespace():
    parts = make_workbook_parts("<row><c><v>1</v></c></row>")
    strict_ns = "http://purl.oclc.org/ooxml/spreadsheetml/main"
    content = zip_parts(
        {name: xml.replace(SPREADSHEET_NS, strict_ns) for name, xml in parts.items()}
    )
    assert read_sheets(content) == [("Tab 0", [(0, ["1"])])]


def test_folder_read_preserves_sheet_order_and_reports_corrupt_files(spark, tmp_path):
    valid_workbook = make_workbook(
        [], *[[[f"sheet {sheet_idx}"]] for sheet_idx in range(1, 9)]
    )
    files = {
        "good.XLSX": valid_workbook,
        "cut.xlsx": valid_workbook[:-40],
        "page.xlsx": b"<html>moved</html>",
        "other.xlsx": zip_parts({"notes.xml": "<notes/>"}),
        "half.xlsx": zip_parts(
            make_workbook_parts("<row><c><v>1</v></c></row>", "<row><c>")
        ),
        "wide.xlsx": zip_parts(
            make_workbook_parts('<row><c r="ZZZZZZZ1"><v>1</v></c></row>')
        ),
        "long.xlsx": zip_parts(
            make_workbook_parts('<row r="99999999999"><c><v>1</v></c></row>')
        ),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    warehouse = Warehouse(spark)
    rows_df = extract_workbook_rows(
        warehouse, read_workbook_folder(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(
        rows_df, "sheet_idx", "sheet_name", "row_idx", "cells"
    ) == [
        (sheet_idx, f"Tab {sheet_idx}", 0, [f"sheet {sheet_idx}"])
        for sheet_idx in range(1, 9)
    ]
    unreadable_urls = collect_sorted_tuples(warehouse.read(UNREADABLE_FILES), "url")
    assert {Path(url).name for (url,) in unreadable_urls} == files.keys() - {
        "good.XLSX"
    }


def test_memory_stays_bounded_for_wide_sparse_rows(spark):
    last_column_cell = '<c r="XFD1" t="inlineStr"><is><t>note</t></is></c>'

    def make_row_xml(values):
        cells = "".join(
            f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values
        )
        return f"<row>{cells}{last_column_cell}</row>"

    price_row = ["2024-01-13", "RJ", "RIO DE JANEIRO", "ETANOL", "4"]
    wide_workbook = zip_parts(
        make_workbook_parts(make_row_xml(HEADER) + make_row_xml(price_row) * 20_000)
    )
    tracemalloc.start()
    cell_counts = [
        len(cells) for _, rows in xlsx.read_sheets(wide_workbook) for _, cells in rows
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert cell_counts == [6] * 20_001
    assert peak_bytes < 20_000_000

    workbooks = [
        wide_workbook,
        make_weekly_workbook("2024-01-13", 5.0),
        zip_parts(make_workbook_parts(make_row_xml(price_row))),
    ]
    files = [
        dict(file_id=file_id, status=200, content=workbook)
        for file_id, workbook in enumerate(workbooks)
    ]
    files = create_df(spark, PRICE_FILES, files)
    parsed = collect_sorted_tuples(
        parse_downloads(files, day("2024-01-22")), "file_id", "outcome", "price"
    )
    assert parsed == [(0, "ok", 4.0), (1, "ok", 5.0), (2, "no_header", None)]
    ((cells,),) = collect_sorted_tuples(
        extract_workbook_rows(Warehouse(spark), files.filter("file_id = 2")), "cells"
    )
    assert cells == [*price_row, *[None] * (xlsx.MAX_COLUMNS - 6), "note"]


def test_python_and_spark_header_detection_agree(spark, small_dir):
    samples = [row["cells"] for row in read_rows(small_dir, ARCHIVE_SHEET_ROWS)]
    samples += [
        ["ＵＦ", "Munici\u0301pio", "PRODUTO"],
        ["estado", "muni", "cip produto"],
    ]
    rows_df = create_df(
        spark, ARCHIVE_SHEET_ROWS, [{"cells": cells} for cells in samples]
    )
    for cells, is_header in rows_df.select(
        "cells", is_header_like(rows_df.cells)
    ).collect():
        assert (
            make_header_predicate()(cell for cell in cells if cell is not None)
            == is_header
        )
