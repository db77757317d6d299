"""Brute-force reference implementation of the price jobs.

Processes one file and one feed at a time and shares no code with the jobs under test.
"""

import html
import io
import re
import unicodedata
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from operator import itemgetter
from statistics import fmean
from string import ascii_uppercase

from pumpcast import tables
from tests.support import utc_timestamp, day, read_rows

RUN_DAY = day("2024-03-04")
RUN_TIME = utc_timestamp("2024-03-04 23:00")
RIO = {
    "state": "RJ",
    "municipality": "RIO DE JANEIRO",
    "location_key": "rio_de_janeiro_rj_sudeste",
}
COLUMN_LETTERS = [
    first + second for first in ["", *ascii_uppercase] for second in ascii_uppercase
]
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?"
DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
    "%m/%d/%Y",
    "%d/%m/%Y",
)


@cache
def decode(content: bytes | None) -> list[tuple[str, dict[int, list]]] | None:
    """Parse an XLSX file with regexes into (sheet name, cells by row) pairs; None if unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
        workbook_xml = parts["xl/workbook.xml"]
    except (zipfile.BadZipFile, KeyError):
        return None

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"(?s)<t(?: [^>]*)?>(.*?)</t>", xml)))

    string_items = re.findall(
        r"(?s)<si>.*?</si>", parts.get("xl/sharedStrings.xml", "")
    )
    shared_strings = [extract_text(item) for item in string_items]
    styles_xml = parts["xl/styles.xml"]
    date_format_ids = [
        "14",
        *re.findall(r'numFmtId="(\d+)" formatCode="[^"]*yy', styles_xml),
    ]
    style_format_ids = re.findall(
        r'<xf numFmtId="(\d+)"', styles_xml.partition("<cellXfs")[2]
    )
    epoch = date(1904, 1, 1) if 'date1904="1"' in workbook_xml else date(1899, 12, 30)
    relationships = parts["xl/_rels/workbook.xml.rels"]
    targets = dict(re.findall(r'Id="(\w+)"[^>]*Target="([^"]*)"', relationships))

    sheets = []
    for name, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', workbook_xml
    ):
        grid = defaultdict(list)
        cell_pattern = r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>'
        for letters, row_number, attributes, xml in re.findall(
            cell_pattern, parts[f"xl/{targets[rel_id]}"]
        ):
            value = (
                extract_text(xml)
                if "inlineStr" in attributes
                else re.search("<v>(.*)</v>", xml)[1]
            )
            style = re.search(r's="(\d+)"', attributes)
            if 't="s"' in attributes:
                value = shared_strings[int(value)]
            elif (
                "t=" not in attributes
                and style
                and style_format_ids[int(style[1])] in date_format_ids
            ):
                value = str(epoch + timedelta(int(float(value))))
            cells = grid[int(row_number) - 1]
            cells += [None] * (COLUMN_LETTERS.index(letters) - len(cells)) + [value]
        sheets.append((html.unescape(name), dict(grid)))
    return sheets


def succeeded(answer: dict | None) -> bool:
    return (
        answer is not None and answer["status"] is not None and answer["status"] < 400
    )


def workbook_rows(files: list[dict]) -> list[dict]:
    return [
        dict(
            file_id=file["file_id"],
            sheet_idx=sheet_idx,
            sheet_name=name,
            row_idx=row_idx,
            cells=cells,
        )
        for file in filter(succeeded, files)
        for sheet_idx, (name, grid) in enumerate((decode(file["content"]) or [])[:8])
        for row_idx, cells in grid.items()
    ]


def _normalize_text(cell: str | None) -> str:
    return (
        unicodedata.normalize("NFKD", (cell or "").lower())
        .encode("ascii", "ignore")
        .decode()
    )


def _parse_date(text: str) -> date | None:
    for date_format in DATE_FORMATS:
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            pass
    return None


def header_row(grid: dict[int, list]) -> int | None:
    texts = {row: "|".join(map(_normalize_text, grid[row])) for row in sorted(grid)}
    patterns = ("estado|uf", "produto", "municip")
    return next(
        (
            row
            for row in texts
            if all(re.search(pattern, texts[row]) for pattern in patterns)
        ),
        None,
    )


def _extract_sheet_prices(
    grid: dict[int, list], location: dict, limited: bool
) -> tuple[str, dict]:
    header_idx = header_row(grid)
    if header_idx is None or (limited and header_idx >= 120):
        return "no_header", {}

    def find_column(*rules):
        matches = [
            col_idx
            for rule in rules
            for col_idx, cell in enumerate(grid[header_idx])
            if all(keyword in _normalize_text(cell) for keyword in rule.split())
        ]
        return matches[0] if matches else None

    required_cols = [
        find_column("estado", "uf"),
        find_column("municip"),
        find_column("produto"),
        find_column("preco medio revenda", "preco medio venda", "preco revenda"),
    ]
    if None in required_cols:
        return "missing_column", {}
    date_col = find_column("data final", "data inicial")

    prices = defaultdict(list)
    for row_idx, cells in grid.items():
        texts = defaultdict(
            str, {index: cell.strip() for index, cell in enumerate(cells) if cell}
        )
        state, city, product, price = (
            texts[col_idx].upper() for col_idx in required_cols
        )
        price_date = RUN_DAY if date_col is None else _parse_date(texts[date_col])
        fuels = [fuel for fuel in ("gasolina", "etanol") if fuel.upper() in product]
        is_location_row = row_idx > header_idx and (state, city) == (
            location["state"],
            location["municipality"],
        )
        if (
            is_location_row
            and fuels
            and price_date
            and re.fullmatch(NUMBER_PATTERN, price)
        ):
            prices[price_date, fuels[0]].append(float(price))
    return ("ok" if prices else "no_rows"), prices


def parse_price_file(
    file: dict, location: dict = RIO, limited: bool = True
) -> tuple[str, int | None, list[dict]]:
    """Return a download's parse outcome, the sheet index used and its bronze rows for a location."""
    if not succeeded(file):
        return ("no_answer" if file["status"] is None else "http_error"), None, []
    if decode(file["content"]) is None:
        return "unreadable", None, []
    outcomes = {"no_header"}
    for sheet_idx, (_, grid) in enumerate(
        decode(file["content"])[: 8 if limited else None]
    ):
        outcome, prices = _extract_sheet_prices(grid, location, limited)
        outcomes.add(outcome)
        if prices:
            metadata = {
                "currency": "BRL",
                "unit": "R$/litro",
                "source": "anp_resumo_semanal_lpc",
            }
            metadata |= {
                "location_key": location["location_key"],
                "ingested_at": file["fetched_at"],
            }
            mean_rows = [
                {"date": d, "product": p, "price": fmean(x)}
                for (d, p), x in prices.items()
            ]
            return "ok", sheet_idx, [row | metadata for row in mean_rows]
    return (
        next(x for x in ("no_rows", "missing_column", "no_header") if x in outcomes),
        None,
        [],
    )


price_key = itemgetter("date", "location_key", "product")
feed_key = itemgetter("source", "entity")


def upsert_rows(existing: list[dict], batch: list[dict], key=price_key) -> list[dict]:
    """Return `existing` with `batch` upserted. For duplicate keys, the last batch row is kept."""
    latest = {key(row): row for row in batch}
    new_keys = latest.keys() - set(map(key, existing))
    return [latest.get(key(row), row) for row in existing] + [
        latest[k] for k in new_keys
    ]


class PriceLoadModel:
    """Compute the expected load results for a directory of price tables, with or without scan limits."""

    def __init__(self, data_dir: str, limited: bool = True):
        self._limited = limited
        self.feeds = read_rows(data_dir, tables.PRICE_FEEDS)
        self.state = read_rows(data_dir, tables.INGESTION_STATE)
        self.bronze = read_rows(data_dir, tables.PRICES)
        self.files = self._in_order(read_rows(data_dir, tables.PRICE_FILES), "file_id")
        pages = self._in_order(read_rows(data_dir, tables.LISTING_PAGES), "page_id")
        self._pages = {page["url"]: page for page in pages}
        self._downloads = {file["url"]: file for file in self.files}

    @staticmethod
    def _in_order(responses: list[dict], id_column: str) -> list[dict]:
        return sorted(
            responses,
            key=lambda response: (response["fetched_at"], response[id_column]),
        )

    def main_feed(self) -> dict:
        (feed,) = [feed for feed in self.feeds if feed["entity"] == "combustiveis_rj"]
        return feed | RIO | {"source": "anp"}

    def cutoff(self, feed: dict) -> date:
        watermarks = [
            row["last_loaded_date"]
            for row in self.state
            if feed_key(row) == feed_key(feed)
        ]
        return max(filter(None, watermarks), default=day("2023-12-11"))

    def links(self, feed: dict) -> list[str]:
        page, urls = self._pages.get(feed["page_url"]), []
        for href in re.findall(
            r'(?i)href="([^"]*)"', succeeded(page) and page["html"] or ""
        ):
            if "resumo_semanal_lpc_" in href.lower() and href.lower().endswith(".xlsx"):
                urls.append(
                    href if href[:4] == "http" else f"https://precos.example{href}"
                )
        return list(dict.fromkeys(urls))

    def candidates(self, feed: dict, cutoff: date) -> list[tuple[int, str]]:
        def parse_week_end(url):
            match = re.search(
                r"resumo_semanal_lpc_\d{4}-\d\d-\d\d_([\d-]{10})\.xlsx", url
            )
            return match and _parse_date(match[1]) or date.max

        links = self.links(feed)[: 40 if self._limited else None]
        return [link for link in enumerate(links) if parse_week_end(link[1]) > cutoff]

    def attempt(self, feed: dict, url: str) -> tuple[str, int | None, list[dict]]:
        if url not in self._downloads:
            return "not_downloaded", None, []
        return parse_price_file(self._downloads[url], feed, self._limited)

    def header_row(self, url: str, sheet_idx: int) -> int:
        return header_row(decode(self._downloads[url]["content"])[sheet_idx][1])

    def loadable(self, feed: dict, cutoff: date) -> list[dict]:
        """Return the candidate links that yield rows for the feed, in page order."""
        loads = []
        for position, url in self.candidates(feed, cutoff):
            if rows := self.attempt(feed, url)[2]:
                link = dict(link_pos=position, url=url, cutoff=cutoff)
                loads.append(
                    feed | link | dict(rows=rows, mark=max(row["date"] for row in rows))
                )
        return loads

    def runs(self, feed: dict) -> list[dict]:
        """Simulate consecutive daily runs until no new file is selected, and return their loads."""
        loads_by_url, cutoff = {}, self.cutoff(feed)
        while (loads := self.loadable(feed, cutoff)) and loads[0][
            "url"
        ] not in loads_by_url:
            loads_by_url[loads[0]["url"]] = loads[0] | {"run_no": len(loads_by_url) + 1}
            cutoff = loads[0]["mark"]
        return list(loads_by_url.values())

    def bronze_after(self, loads_by_priority: list[dict]) -> list[dict]:
        return upsert_rows(
            self.bronze,
            [row for load in loads_by_priority[::-1] for row in load["rows"]],
        )

    def state_after(self, loads_in_write_order: list[dict]) -> list[dict]:
        values = [
            (*feed_key(load), load["mark"], RUN_TIME) for load in loads_in_write_order
        ]
        state_rows = [dict(zip(tables.INGESTION_STATE.columns, row)) for row in values]
        return upsert_rows(self.state, state_rows, feed_key)

    def streamed(self) -> list[dict]:
        feeds = sorted(self.feeds, key=itemgetter("entity"), reverse=True)
        rows = [
            row
            for file in self.files
            for feed in feeds
            for row in parse_price_file(file, feed)[2]
        ]
        return upsert_rows([], rows)

    def reissues(self) -> list[dict]:
        versions_by_url = defaultdict(list)
        for file in self.files:
            if prices := {
                (row["date"], row["product"]): row["price"]
                for row in parse_price_file(file)[2]
            }:
                versions_by_url[file["url"]].append((file["file_id"], prices))
        changes = []
        for url, versions in versions_by_url.items():
            (first_id, first_prices), (last_id, last_prices) = versions[0], versions[-1]
            for week, product in first_prices.keys() | last_prices.keys():
                old = first_prices.get((week, product))
                new = last_prices.get((week, product))
                if None in (old, new) or abs(old - new) > 1e-6:
                    change = (
                        "added"
                        if old is None
                        else "removed" if new is None else "revised"
                    )
                    changes.append(
                        dict(url=url, date=week, product=product, change=change)
                        | dict(first_file_id=first_id, last_file_id=last_id)
                        | dict(old_price=old, new_price=new)
                    )
        return changes
