"""Fake weather and price responses, in the format the fetch jobs write to the landing tables."""

import json

from pumpcast.tables import (
    INGESTION_STATE,
    LISTING_PAGES,
    LOCATIONS,
    PRICE_FEEDS,
    PRICE_FILES,
)
from tests.support import utc_timestamp, day, write_table
from tests.workbooks import ORIGIN, make_listing_html

MAIN_FEED = {
    "entity": "combustiveis_rj",
    "source": "anp",
    "page_url": f"{ORIGIN}/weeks",
    "state": "RJ",
    "municipality": "RIO DE JANEIRO",
    "location_key": "rio_de_janeiro_rj_sudeste",
}


def place(key: str | None, latitude: float | None = -22.9) -> dict:
    return {"location_key": key, "latitude": latitude, "longitude": -43.2}


def make_weather_body(max_temps: dict[str, float | None], **overrides) -> str:
    """Build a weather API response body with the given maximum temperature per day."""
    daily = {
        "time": list(max_temps),
        "temperature_2m_max": list(max_temps.values()),
        "temperature_2m_min": [20] * len(max_temps),
        "precipitation_sum": [0.5] * len(max_temps),
    }
    return json.dumps(
        {"latitude": -22.875, "longitude": -43.125, "daily": daily | overrides}
    )


def make_response_row(
    response_id: int, key: str | None, fetched_at: str, body: str, status=200
) -> dict:
    metadata = {"response_id": response_id, "fetched_at": utc_timestamp(fetched_at)}
    return metadata | place(key) | {"status": status, "body": body}


class FakePriceSite:
    """Test double for the main feed's listing page and file downloads."""

    def __init__(self, data_dir: str):
        self.links: list[str] = []
        self._data_dir = data_dir
        self._files: list[dict] = []
        self._when = {"fetched_at": utc_timestamp("2024-01-22 06:00")}

    def publish(self, url: str, content: bytes, status: int = 200) -> None:
        """Record a download of the URL, adding it to the listing page if it is new."""
        if url not in self.links:
            self.links.append(url)
        response = {
            "file_id": len(self._files),
            "url": url,
            "status": status,
            "content": content,
        }
        self._files.append(self._when | response)

    def land(self, bookmark: str | None = None, page_status: int = 200) -> None:
        """Write the source tables, with a successful page snapshot preceding the current one."""
        page = self._when | {
            "url": MAIN_FEED["page_url"],
            "html": make_listing_html(*self.links),
        }
        pages = [
            page | {"page_id": 1, "status": 200},
            page | {"page_id": 2, "status": page_status},
        ]
        state = [MAIN_FEED | {"last_loaded_date": day(bookmark)}] if bookmark else []
        write_table(self._data_dir, LISTING_PAGES, pages)
        write_table(self._data_dir, PRICE_FILES, self._files)
        write_table(self._data_dir, PRICE_FEEDS, [MAIN_FEED])
        write_table(self._data_dir, INGESTION_STATE, state)
        write_table(self._data_dir, LOCATIONS, [place(MAIN_FEED["location_key"])])
