"""Send HTTP requests from the executors, one per row."""

import sys
from collections.abc import Callable, Iterator, Mapping
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Sends one GET request: (url, headers, timeout) -> (status, content, optional Content-Type).
HttpGet = Callable[[str, Mapping[str, str], float], tuple]

# Sends a DataFrame of requests, given a timeout and headers, and adds `RESPONSE_SCHEMA` columns.
Transport = Callable[[DataFrame, float, Mapping[str, str]], DataFrame]

# Default limit on concurrent requests. Callers can raise it if the service can handle more.
MAX_CONNECTIONS = 16

RESPONSE_SCHEMA = pa.schema(
    [
        ("status", pa.int32()),
        ("content", pa.binary()),
        ("content_type", pa.string()),
        ("error", pa.string()),
    ]
)
RESPONSES_PER_BATCH = 32
URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int, bytes, str | None]:
    """Send a GET request. An HTTP error status is returned as a normal response, not raised."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not an HTTP url: {url}")
    request = Request(quote(url, safe=URL_SAFE_CHARS), headers=dict(headers))
    try:
        with urlopen(request, timeout=timeout) as response:
            return (
                response.status,
                response.read(),
                response.headers.get("Content-Type"),
            )
    except HTTPError as http_error:
        with http_error:
            return (
                http_error.code,
                http_error.read(),
                http_error.headers.get("Content-Type"),
            )


def fetch_urls(
    requests_df: DataFrame,
    timeout: float,
    headers: Mapping[str, str],
    get: HttpGet = http_get,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Fetch each row's `url` and add the response or an `error`. This is the default `Transport`.

    Every action on the result resends the requests, so write it once and read that output back.
    """

    def fetch_url(url: str) -> dict:
        try:
            return dict(zip(RESPONSE_SCHEMA.names, get(url, headers, timeout)))
        except (OSError, HTTPException, ValueError) as exc:
            return {"error": f"{type(exc).__name__}: {exc}"}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, RESPONSES_PER_BATCH):
                chunk = batch.slice(offset, RESPONSES_PER_BATCH)
                responses = [fetch_url(url) for url in chunk["url"].to_pylist()]
                columns = (
                    chunk.columns
                    + pa.RecordBatch.from_pylist(responses, RESPONSE_SCHEMA).columns
                )
                yield pa.record_batch(
                    columns, names=chunk.schema.names + RESPONSE_SCHEMA.names
                )

    output_schema = StructType(
        [*requests_df.schema, *from_arrow_schema(RESPONSE_SCHEMA)]
    )
    # Partition and sort by all columns so that the request order is deterministic across retries.
    partitioned_df = requests_df.repartition(connections, *requests_df.columns)
    return partitioned_df.sortWithinPartitions(*requests_df.columns).mapInArrow(
        fetch_partition, output_schema
    )
