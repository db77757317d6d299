"""Builders for synthetic XLSX files and listing pages used in tests."""

import io
import zipfile
from datetime import date, timedelta
from string import ascii_uppercase
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

ORIGIN = "https://precos.example"
HEADER = ["DATA FINAL", "ESTADO", "MUNICÍPIO", "PRODUTO", "PREÇO MÉDIO REVENDA"]


def zip_parts(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_relationships_xml(*types_and_targets: tuple[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="r{index}" Type="{OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(types_and_targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships}</Relationships>'


def make_workbook_parts(
    *sheet_data: str, strings="", styles="", settings=""
) -> dict[str, str]:
    """Build XLSX package parts from raw row XML. Sheet files are numbered in reverse tab order."""
    sheet_paths = [
        f"worksheets/sheet{len(sheet_data) - tab}.xml" for tab in range(len(sheet_data))
    ]
    tabs = "".join(
        f'<sheet name="Tab {tab}" r:id="r{tab}"/>' for tab in range(len(sheet_paths))
    )
    return {
        "_rels/.rels": make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELS_NS}">{settings}<sheets>{tabs}</sheets>'
            "</workbook>"
        ),
        "xl/_rels/workbook.xml.rels": make_relationships_xml(
            *[("worksheet", path) for path in sheet_paths],
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "/xl/styles.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
        **{
            f"xl/{path}": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
            for path, rows in zip(sheet_paths, sheet_data)
        },
    }


def make_workbook(*sheets: list[list]) -> bytes:
    """Build an XLSX file with one sheet per list of rows, writing all cells as inline strings."""

    def make_row_xml(row_number: int, values: list) -> str:
        cells = [
            f'<c r="{column}{row_number}" t="inlineStr"><is><t>{escape(str(value))}</t></is></c>'
            for column, value in zip(ascii_uppercase, values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    sheet_data = [
        "".join(make_row_xml(*indexed_row) for indexed_row in enumerate(rows, 1))
        for rows in sheets
    ]
    return zip_parts(make_workbook_parts(*sheet_data))


def make_weekly_workbook(
    week_end: str, gasoline_price: float, municipality: str = "RIO DE JANEIRO"
) -> bytes:
    return make_workbook(
        [HEADER, [week_end, "RJ", municipality, "GASOLINA COMUM", gasoline_price]]
    )


def make_week_url(week_end: str, extension: str = "xlsx") -> str:
    week_start = date.fromisoformat(week_end) - timedelta(6)
    return f"{ORIGIN}/f/resumo_semanal_lpc_{week_start}_{week_end}.{extension}"


def make_listing_html(*urls: str) -> str:
    return "".join(f'<a href="{url.removeprefix(ORIGIN)}">week</a>' for url in urls)
