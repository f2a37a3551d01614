"""Fetching measurement pages from the REST API on executors.

Requests are rows of a DataFrame (see :func:`operators.catalog.request_table`),
spread over a fixed number of partitions so the cluster-wide request rate is
at most ``partitions / pace_seconds``; each task also pauses ``group_pause``
seconds after every ``group_size`` requests.  Each task sends its requests one at a
time through a *transport* -- ``transport(request_row, url) -> (status, body)``
-- retrying any non-200 reply after the back-off delays (31, 41 and 51 s by
default) and following pages while a page is full.  Every attempt becomes one
output row, so the replies are kept exactly as received; decoding happens
later in Spark (:mod:`operators.replies`).

Delivery is at least once: a retried task repeats its requests.  Downstream
loads deduplicate, so repeats are harmless.
"""

from __future__ import annotations

import datetime as dt
import itertools
import time
import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sensor_warehouse.functions.replies import PAGE_SIZE

BACKOFF_SECONDS = (31.0, 41.0, 51.0)

FETCHED = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("locationId", T.LongType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("waited_seconds", T.DoubleType()),
])

#: The same columns as the tasks hand them on.
REPLY = pa.schema([
    ("response_id", pa.int64()), ("locationId", pa.int64()), ("parameter", pa.string()), ("ingest_date", pa.date32()),
    ("page", pa.int32()), ("attempt", pa.int32()), ("status", pa.int32()), ("fetched_at", pa.timestamp("us", tz="UTC")),
    ("url", pa.string()), ("body", pa.string()), ("waited_seconds", pa.float64()),
])

Transport = Callable[[dict, str], tuple[int | None, str | None]]


def http_transport(timeout: float = 60.0) -> Transport:
    """A transport doing real HTTP GETs with the standard library."""
    import urllib.error
    import urllib.request

    def get(_row: dict, url: str) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return get


def _count_results(body: str | None) -> int:
    """Records on a page, for the paging decision only (0 when undecodable)."""
    import json

    try:
        data = json.loads(body or "")
    except ValueError:
        return 0
    results = data.get("results") if isinstance(data, dict) else None
    return len(results) if isinstance(results, list) else 0


def fetch_request(row: dict, transport: Transport, *, page_size: int = PAGE_SIZE, max_attempts: int = 4,
                  backoff: tuple[float, ...] = BACKOFF_SECONDS,
                  pace_seconds: float = 1.0, sleep: Callable[[float], None] = time.sleep,
                  clock: Callable[[], dt.datetime] | None = None) -> Iterator[dict]:
    """All attempts of one request as they end: pages in order, each retried until 200 or attempts run out.

    Pages follow until one is not full or equals the one before it, as from an API that has no pages.
    """
    now = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    first = row.get("first_attempt")
    first_attempt = 1 if first is None or pd.isna(first) else int(first)
    last = None
    for page in itertools.count(1):
        url = f"{row['url']}&page={page}"
        waited = 0.0
        page_ok = False
        n_results = 0
        for i in range(max_attempts):
            try:
                status, body = transport(row, url)
            except Exception as exc:  # a failed connection is a failed attempt, not a failed task
                status, body = None, f"{type(exc).__name__}: {exc}"
            yield {"response_id": uuid.uuid4().int >> 65, "locationId": row["locationId"],
                   "parameter": row["parameter"], "ingest_date": row["ingest_date"], "page": page,
                   "attempt": first_attempt + i, "status": status, "fetched_at": now(), "url": url,
                   "body": body, "waited_seconds": waited}
            if status == 200:
                page_ok = True
                n_results = _count_results(body)
                sleep(pace_seconds)
                break
            if i < max_attempts - 1:
                delay = backoff[min(i, len(backoff) - 1)]
                sleep(delay)
                waited = delay
        if not page_ok or n_results < page_size or body == last:
            break
        last = body


def fetch_all(records: Iterable[dict], transport: Transport, group_size: int = 3, group_pause: float = 6.0,
              **options) -> Iterator[dict]:
    """Fetch requests one after another, pausing after every ``group_size`` requests."""
    pause = options.get("sleep", time.sleep)
    for i, rec in enumerate(records, start=1):
        yield from fetch_request(rec, transport, **options)
        if group_size and i % group_size == 0:
            pause(group_pause)


def fetch(requests: DataFrame, transport_factory: Callable[[], Transport] = http_transport,
          partitions: int = 4, **options) -> DataFrame:
    """Send every request through a transport on executors; one row per attempt.

    ``requests`` needs ``locationId, parameter, ingest_date, url``; any extra
    columns are passed to the transport in the row.  ``transport_factory`` is
    called once per task, so connection pools are not shipped from the driver.
    ``options`` are passed to :func:`fetch_request` (paging, back-off, pacing),
    except ``group_size`` and ``group_pause`` (default: 6 s after every 3
    requests), which pace the task as a whole.
    """

    group_size = int(options.pop("group_size", 3))
    group_pause = float(options.pop("group_pause", 6.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = transport_factory()
        # One request at a time becomes Python objects, as its columns can be large.
        records = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
        # Each reply is handed on at once, so a task holds one at a time.
        for reply in fetch_all(records, transport, group_size, group_pause, **options):
            yield pa.RecordBatch.from_pylist([reply], schema=REPLY)

    return requests.repartition(partitions).mapInArrow(run, FETCHED)
