"""Decode the bytes of one XLSX file (ECMA-376) into rows of text. Runs inside Spark tasks."""

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# A row index and its (column index, value) pairs in column order. Both indices are zero-based.
Row = tuple[int, list[tuple[int, str]]]

# IDs of the built-in number formats that display a date.
DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, 50, 51, 54, 57, 58}

# Literals in a format code: quoted text, [colours and locales], and escaped characters.
FORMAT_LITERALS = re.compile(r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].')

# Parsing a whole sheet at once is faster, but sheets with this much XML are streamed to save memory.
STREAM_FROM_BYTES = 4_000_000

MAX_ROW_NUMBER = 2**31 - 1
MAX_COLUMNS = 16_384


def read_sheets(content: bytes) -> Iterator[tuple[str, Iterator[Row]]]:
    """Yield each sheet's name and non-blank rows, in tab order. Raises on reaching corrupt data.

    Rows are decoded lazily, so consume each sheet's rows before advancing to the next sheet.
    """
    with ZipFile(io.BytesIO(content)) as archive:
        workbook_path = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        workbook = fromstring(archive.read(workbook_path))
        relationships = _read_relationships(archive, workbook_path)
        reader = _SheetReader(archive, workbook, dict(relationships.values()))

        def iter_rows(sheet: Element) -> Iterator[Row]:
            (relationship_id,) = [
                value for name, value in sheet.items() if name.endswith("}id")
            ]
            yield from reader.rows(relationships[relationship_id][1])

        for sheet in workbook.find("{*}sheets"):
            yield sheet.get("name"), iter_rows(sheet)


def shows_date(format_code: str) -> bool:
    """Return whether a custom number format displays a date. With `h` or `s`, `m` means minutes."""
    letters = set(FORMAT_LITERALS.sub("", format_code.lower()).split(";")[0])
    return bool(letters & {"d", "y"}) or ("m" in letters and not letters & {"h", "s"})


class _SheetReader:
    """Converts cells to text using the workbook's shared strings, styles and date system."""

    def __init__(self, archive: ZipFile, workbook: Element, part_paths: dict[str, str]):
        def read_part(part_type: str) -> Element:
            return (
                fromstring(archive.read(part_paths[part_type]))
                if part_type in part_paths
                else Element(part_type)
            )

        self._archive = archive
        self._namespace = workbook.tag.removesuffix("workbook")
        self._strings = [self._text(item) for item in read_part("sharedStrings")]
        self._date_styles = _date_styles(read_part("styles"))
        self._from_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.iterfind("{*}workbookPr")
        )
        self._columns, self._dates = {}, {}

    def rows(self, path: str) -> Iterator[Row]:
        """Yield the sheet's non-blank rows."""
        row_number = 0
        for row in self._row_elements(path):
            row_number = int(row.get("r", row_number + 1))
            if not 1 <= row_number <= MAX_ROW_NUMBER:
                raise ValueError(f"there is no row {row_number}")
            if cells := self._cells(row):
                yield row_number - 1, cells
            row.clear()

    def _row_elements(self, path: str) -> Iterator[Element]:
        tag = self._namespace + "row"
        if self._archive.getinfo(path).file_size < STREAM_FROM_BYTES:
            return fromstring(self._archive.read(path)).iter(tag)
        return (
            element
            for _, element in iterparse(self._archive.open(path))
            if element.tag == tag
        )

    def _cells(self, row: Element) -> list[tuple[int, str]]:
        values = {}
        column_idx = -1
        value_tag = self._namespace + "v"
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in self._columns:
                self._columns[letters] = _column_index(letters)
            column_idx = self._columns[letters] if letters else column_idx + 1
            if (value := self._value(cell, cell.findtext(value_tag))) is not None:
                values[column_idx] = value
        return sorted(values.items())

    def _value(self, cell: Element, raw_value: str | None) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline_string = cell.find(self._namespace + "is")
            return None if inline_string is None else self._text(inline_string)
        if not raw_value:
            return raw_value if cell_type == "str" else None
        if cell_type == "n":
            return (
                self._date(raw_value)
                if cell.get("s", "0") in self._date_styles
                else raw_value
            )
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "FALSE" if raw_value == "0" else "TRUE"
        return raw_value.partition("T")[0] if cell_type == "d" else raw_value

    def _text(self, item: Element) -> str:
        """Concatenate plain text and rich text runs, ignoring phonetic hints."""
        text_runs = [item, *item.findall(self._namespace + "r")]
        return "".join(
            [text_run.findtext(self._namespace + "t", "") for text_run in text_runs]
        )

    def _date(self, serial: str) -> str:
        if serial not in self._dates:
            self._dates[serial] = _serial_to_iso_date(serial, self._from_1904)
        return self._dates[serial]


def _read_relationships(archive: ZipFile, part_path: str) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each of a part's relationships, keyed by ID."""
    folder, name = posixpath.split(part_path)
    return {
        relationship.get("Id"): (
            posixpath.basename(relationship.get("Type")),
            posixpath.normpath(
                posixpath.join(folder, relationship.get("Target"))
            ).lstrip("/"),
        )
        for relationship in fromstring(
            archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
    }


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that use a date format."""
    is_date = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        is_date[int(custom_format.get("numFmtId"))] = shows_date(
            custom_format.get("formatCode", "")
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        str(style_idx)
        for style_idx, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _serial_to_iso_date(serial: str, is_1904_system: bool) -> str:
    try:
        days = float(serial) // 1
        # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = date(1904, 1, 1) if is_1904_system else date(1899, 12, 30 + (days < 60))
        return (epoch + timedelta(days)).isoformat()
    except (OverflowError, ValueError):
        return serial


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= MAX_COLUMNS:
        raise ValueError(f"there is no column {letters}")
    return number - 1
