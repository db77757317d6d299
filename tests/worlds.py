"""Generators for small, randomized test datasets with dirty data and edge cases."""

import math
import random
from datetime import timedelta

from pumpcast import tables
from tests.sites import MAIN_FEED
from tests.support import utc_timestamp, day, write_table
from tests.workbooks import ORIGIN, make_listing_html, make_week_url, make_workbook

WEEK_END_DATES = [
    day("2024-03-02") - timedelta(weeks=weeks_ago) for weeks_ago in range(14)
]
MUNICIPALITIES = [
    ("RJ", "RIO DE JANEIRO"),
    ("RJ", "NITERÓI"),
    ("SP", "SANTOS"),
    ("SP", "IN NO SHEET"),
]
FETCH_TIMES = [utc_timestamp("2024-03-03 06:00"), utc_timestamp("2024-03-04 06:00")]

HEADER_VARIANTS = {
    "state": ["ESTADO", "UF", " Estado\n"],
    "town": ["MUNICÍPIO", "Município"],
    "product": ["PRODUTO", "Ｐroduto"],
    "price": ["PREÇO MÉDIO REVENDA", "Preço médio de venda"],
    "lowest": ["PREÇO MÍNIMO REVENDA"],
    "end": ["DATA FINAL", "Data ﬁnal"],
    "start": ["DATA INICIAL"],
}


def _generate_sheet(rng: random.Random, week_end) -> list[list]:
    fields = rng.sample(list(HEADER_VARIANTS), rng.choice([7, 7, 7, 6, 5]))
    title_rows = [["Boletim"]] * 6 + [[], ["Produtos por UF e município"]]
    rows = rng.sample(title_rows, rng.randint(0, 1))
    rows.append([rng.choice(HEADER_VARIANTS[field]) for field in fields])
    for _ in range(rng.randint(0, 20)):
        state, municipality = rng.choice(MUNICIPALITIES[:-1])
        cell_choices = {
            "state": [state] * 5 + [f" {state.lower()}\t", None],
            "town": [municipality, municipality.title()],
            "product": ["GASOLINA COMUM", "gasolina com etanol", "Etanol", "GLP"],
            "price": [f"{rng.uniform(3, 7):.2f}"] * 8 + ["5,49", "5f", " 4. "],
            "lowest": ["1"],
            "end": [week_end] * 8
            + [f"{week_end:%d/%m/%Y}", f"{week_end} 08:00:00", "2024-02-30", None],
            "start": [week_end - timedelta(6)],
        }
        rows += [[rng.choice(cell_choices[field]) for field in fields]] * rng.randint(
            1, 2
        )
    return rows


def _generate_download(rng: random.Random, url: str, week_end) -> dict:
    content_week_end = rng.choice([week_end] * 5 + [rng.choice(WEEK_END_DATES)])
    content = make_workbook(
        *[_generate_sheet(rng, content_week_end) for _ in range(rng.randint(1, 3))]
    )
    return {
        "url": url,
        "fetched_at": rng.choice(FETCH_TIMES),
        "status": rng.choice([200] * 10 + [404, None]),
        "content": rng.choice([content] * 10 + [content[:100], None]),
    }


def write_price_source_tables(base_dir: str, seed: int = 1) -> None:
    """Write randomized input tables for price ingestion.

    Feeds share listing pages, municipalities and location keys. The data includes
    duplicate and unordered links, and missing, failed or corrupt downloads.
    """
    rng, pages, downloads = random.Random(seed), [], []
    page_urls = [MAIN_FEED["page_url"], *[f"{ORIGIN}/page{i}" for i in range(4)]]
    for page_url, latest_status in zip(page_urls, [200, 200, 200, 503]):
        week_end_by_url = {
            make_week_url(str(week_end), rng.choice(["xlsx"] * 9 + ["XLSX"])): week_end
            for week_end in sorted(
                rng.sample(WEEK_END_DATES, 9), reverse=rng.random() < 0.4
            )
        }
        for status, listed_urls in [
            (200, list(week_end_by_url)[3:]),
            (latest_status, [*week_end_by_url, *week_end_by_url]),
        ]:
            page = {
                "url": page_url,
                "status": status,
                "html": make_listing_html(*listed_urls),
            }
            pages.append(page | {"page_id": len(pages), "fetched_at": FETCH_TIMES[0]})
        downloads += [
            _generate_download(rng, *link)
            for link in week_end_by_url.items()
            if rng.random() < 0.9
        ]

    feeds, ingestion_state = [MAIN_FEED], []
    for i in range(40):
        feed = dict(zip(("state", "municipality"), rng.choice(MUNICIPALITIES)))
        feed |= {
            "entity": f"feed{i}",
            "source": "anp",
            "page_url": rng.choice(page_urls),
        }
        feeds.append(
            feed | {"location_key": rng.choice([MAIN_FEED["location_key"], "b", "c"])}
        )
        for watermark in rng.sample([None, *WEEK_END_DATES], rng.randint(0, 2)):
            ingestion_state.append(
                feed
                | {"source": rng.choice(["anp", "ANP"]), "last_loaded_date": watermark}
            )

    key_choices = {
        "date": WEEK_END_DATES,
        "location_key": [MAIN_FEED["location_key"], "b"],
    }
    key_choices["product"] = ["gasolina", "etanol"]
    bronze_rows = [
        {column: rng.choice([*key_choices[column], None]) for column in key_choices}
        for _ in range(90)
    ]

    price_files = [
        download | {"file_id": file_id} for file_id, download in enumerate(downloads)
    ]
    write_table(base_dir, tables.LISTING_PAGES, pages)
    write_table(base_dir, tables.PRICE_FILES, price_files)
    write_table(base_dir, tables.PRICE_FEEDS, feeds)
    write_table(base_dir, tables.INGESTION_STATE, ingestion_state)
    write_table(base_dir, tables.PRICES, bronze_rows)


def add_dirty_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    """Return the rows shuffled together with duplicates of a 10% sample, with random values nulled."""
    duplicates = [
        {
            column: None if rng.random() < 0.15 else value
            for column, value in row.items()
        }
        for row in rng.sample(rows, len(rows) // 10)
    ]
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def write_history_tables(base_dir: str, seed: int = 1) -> None:
    """Write randomized location, weather and price history tables.

    Weather has seasonal temperatures and autocorrelated rainfall, and prices have
    Gaussian noise. The data includes missing values, date gaps and superseded rows.
    """
    rng = random.Random(seed)
    locations = []
    weather = []
    prices = []
    superseded, current = ({"ingested_at": timestamp} for timestamp in FETCH_TIMES)
    for i in range(130):
        key = {"location_key": f"place{i}" if i else ""}
        locations += [key | {"state": rng.choice(["RJ", "SP"])}] * rng.randint(0, 2)
        base_temp = rng.uniform(18, 34)
        max_precip = rng.uniform(4, 20)
        is_wet = False
        for days_ago in range(rng.choice([20, 100, 100, 100, 100, 100, 250])):
            is_wet = rng.random() < (0.7 if is_wet else 0.2)
            temp_max = base_temp + 4 * math.cos(days_ago / 58) + rng.gauss(0, 1)
            precip = rng.choice(
                [is_wet * rng.uniform(1, max_precip)] * 50 + [None, -1.0]
            )
            row = key | {
                "date": WEEK_END_DATES[0] - timedelta(days_ago),
                "precip_sum": precip,
            }
            row |= {"temp_max": temp_max, "temp_min": temp_max - 9}
            versions = [row | current, row | superseded | {"temp_max": 99.0}]
            weather += versions[: rng.choice([0, 2] + [1] * 30)]
        for product, mean_price in {"gasolina": 6, "etanol": 4, "diesel": 5}.items():
            for weeks_ago in range(25):
                price = rng.choice([rng.gauss(mean_price, 0.1)] * 30 + [None, 0.0])
                week_end = WEEK_END_DATES[0] - timedelta(weeks=weeks_ago)
                prices.append(
                    key
                    | current
                    | {"date": week_end, "product": product, "price": price}
                )

    write_table(base_dir, tables.LOCATIONS, add_dirty_duplicates(locations, rng))
    write_table(base_dir, tables.WEATHER, add_dirty_duplicates(weather, rng))
    write_table(base_dir, tables.PRICES, add_dirty_duplicates(prices, rng))
