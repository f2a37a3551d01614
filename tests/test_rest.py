"""Fetching with a scripted transport: retries, back-off, paging, outcomes."""

import json

import pytest
from pyspark.sql import functions as F

from sensor_warehouse.operators import replies as rep
from sensor_warehouse.sources import rest

# Invented replies of a measurements API.
RECORD = {"locationId": 1, "location": "Somewhere", "parameter": "pm25", "value": 4,
          "date": {"utc": "2024-03-05T04:30:00+00:00", "local": "2024-03-05T10:00:00+05:30"}}


def body(n):
    return json.dumps({"meta": {"found": n}, "results": [RECORD] * n})


def scripted(replies):
    calls = []
    it = iter(replies)

    def transport(_row, url):
        calls.append(url)
        return next(it)

    return transport, calls


ROW = {"locationId": 1, "parameter": "pm25", "ingest_date": None, "url": "http://api.invalid/x?a=1"}

CASES = [
    ("two records", [(200, body(2))], 1, [1.0], "ok"),
    ("no records", [(200, body(0))], 1, [1.0], "empty"),
    ("429 then 200", [(429, "{}"), (200, body(2))], 2, [31.0, 1.0], "ok"),
    ("400 four times", [(400, "{}")] * 4, 4, [31.0, 41.0, 51.0], "failed"),
    ("truncated JSON", [(200, '{"results": [{"loca')], 1, [1.0], "failed"),
    ("no results key", [(200, '{"detail": "x"}')], 1, [1.0], "failed"),
]


@pytest.mark.parametrize("name,replies,n_calls,sleeps,outcome", CASES, ids=[c[0] for c in CASES])
def test_fetch_request(spark, name, replies, n_calls, sleeps, outcome):
    transport, calls = scripted(replies)
    slept = []
    rows = list(rest.fetch_request(ROW, transport, sleep=slept.append))
    assert len(calls) == n_calls and len(rows) == n_calls
    assert slept == sleeps
    assert [r["attempt"] for r in rows] == list(range(1, n_calls + 1))
    df = spark.createDataFrame([{**r, "ingest_date": None} for r in rows], rest.FETCHED)
    got = rep.classify(df).orderBy("attempt").collect()[-1]["outcome"]
    assert got == outcome


def test_full_page_then_short_page(spark):
    transport, calls = scripted([(200, body(3)), (200, body(1))])
    rows = list(rest.fetch_request(ROW, transport, page_size=3, sleep=lambda s: None))
    assert [r["page"] for r in rows] == [1, 2]
    assert calls[1].endswith("&page=2")


def test_connection_error_is_a_failed_attempt():
    def broken(_row, _url):
        raise ConnectionError("down")

    rows = list(rest.fetch_request(ROW, broken, sleep=lambda s: None))
    assert len(rows) == 4 and all(r["status"] is None for r in rows)


def test_fetch_on_executors_and_log(spark):
    requests = spark.createDataFrame(
        [(1, "pm25", "http://api.invalid/a"), (2, "pm25", "http://api.invalid/b")],
        "locationId bigint, parameter string, url string").withColumn("ingest_date", F.lit("2024-03-20").cast("date"))

    def factory():
        def transport(row, _url):
            return (200, body(2)) if row["locationId"] == 1 else (500, None)
        return transport

    fetched = rest.fetch(requests, factory, partitions=2, sleep=lambda s: None)
    log = {r.locationId: r for r in rep.fetch_log(requests.select(*rep.REQUEST_KEY), fetched).collect()}
    assert log[1].outcome == "ok" and log[1].n_records == 2 and log[1].attempts == 1
    assert log[2].outcome == "failed" and log[2].attempts == 4 and not log[2].truncated


def test_pause_after_every_third_request():
    slept = []
    rows = list(rest.fetch_all([dict(ROW, locationId=i) for i in range(7)], lambda _r, _u: (200, body(1)),
                               sleep=slept.append))
    assert len(rows) == 7
    assert slept == [1.0, 1.0, 1.0, 6.0, 1.0, 1.0, 1.0, 6.0, 1.0]


def test_fetch_many_requests_on_one_task(spark):
    requests = spark.createDataFrame([(i, "pm25", f"http://api.invalid/{i}") for i in range(7)],
                                     "locationId bigint, parameter string, url string") \
        .withColumn("ingest_date", F.lit("2024-03-20").cast("date"))

    def factory():
        return lambda _row, _url: (200, body(1))

    fetched = rest.fetch(requests, factory, partitions=1, sleep=lambda s: None, group_pause=6.0)
    assert fetched.count() == 7


def _refetch_setup(spark):
    from sensor_warehouse.session import scratch_folder

    folder = scratch_folder(spark, "t-replies")
    requests = spark.createDataFrame(
        [(1, "pm25", "http://api.invalid/a"), (2, "pm25", "http://api.invalid/b")],
        "locationId bigint, parameter string, url string").withColumn("ingest_date", F.lit("2024-03-20").cast("date"))
    # A first pass made up for the test: request 1 succeeded, request 2 failed once.
    first = [{"response_id": 1, "locationId": 1, "parameter": "pm25", "page": 1, "attempt": 1, "status": 200,
              "url": "http://api.invalid/a&page=1", "body": body(2)},
             {"response_id": 2, "locationId": 2, "parameter": "pm25", "page": 1, "attempt": 1, "status": 503,
              "url": "http://api.invalid/b&page=1", "body": None}]
    rows = [dict(r, ingest_date=None, fetched_at=None, waited_seconds=None) for r in first]
    spark.createDataFrame(rows, rest.FETCHED).withColumn("ingest_date", F.lit("2024-03-20").cast("date")) \
        .withColumn("refetch_round", F.lit(0)).write.parquet(folder)
    return requests, folder


def _recovers_in_second_round():
    # The server made up for the test answers only from the sixth attempt on.
    def transport(row, _url):
        return (200, body(3)) if int(row["first_attempt"]) >= 6 else (502, "bad gateway")
    return transport


def test_an_api_without_pages_is_asked_twice_at_most():
    asked = []

    def transport(_row, url):
        asked.append(url)
        return 200, body(3)

    assert len(list(rest.fetch_request(ROW, transport, page_size=3, sleep=lambda s: None))) == len(asked) == 2


def test_replies_are_handed_on_as_they_arrive():
    asked = []

    def transport(_row, url):
        asked.append(url)
        return 200, body(1)

    replies = rest.fetch_all((dict(ROW, locationId=i) for i in range(1000)), transport, sleep=lambda s: None)
    assert next(replies)["locationId"] == 0 and next(replies)["locationId"] == 1 and len(asked) == 2
