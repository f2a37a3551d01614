"""Cases at the edges of fetching, decoding, clipping, publishing and reruns."""

import datetime as dt
import json
import math

from sensor_warehouse.functions.replies import decoded_results
from sensor_warehouse.operators import hourly, runs
from sensor_warehouse.operators import replies as rep
from sensor_warehouse.session import scratch_folder
from sensor_warehouse.sources import rest

DAY = dt.date(2024, 3, 20)


def test_all_pages_of_a_long_request_are_fetched():
    def transport(row, url):
        page = int(url.rsplit("=", 1)[1])
        return 200, json.dumps({"results": [{"value": page}] * (2 if page < 15 else 1)})

    row = {"locationId": 1, "parameter": "pm25", "ingest_date": DAY, "url": "http://x/?a=1"}
    got = list(rest.fetch_request(row, transport, page_size=2, sleep=lambda s: None))
    assert [r["page"] for r in got] == list(range(1, 16))


def test_request_with_a_failed_later_page_is_incomplete(spark):
    full = json.dumps({"results": [{"value": 1.0}] * 1000})
    rows = [(1, 1, "pm25", DAY, 1, 1, 200, full), (2, 1, "pm25", DAY, 2, 1, 500, None),
            (3, 2, "pm25", DAY, 1, 1, 200, '{"results": []}'), (4, 3, "pm25", DAY, 1, 1, 200, full)]
    replies = spark.createDataFrame(
        [(*r[:7], dt.datetime(2024, 3, 21), r[7]) for r in rows],
        "response_id long, locationId long, parameter string, ingest_date date, page int, attempt int, status int, "
        "fetched_at timestamp, body string")
    requests = spark.createDataFrame([(i, "pm25", DAY) for i in (1, 2, 3, 4)], "locationId long, parameter string, ingest_date date")
    assert {r.locationId for r in rep.incomplete_requests(requests, replies).collect()} == {1, 3, 4}


def test_body_must_be_one_json_object_and_nothing_else(spark):
    bodies = ['{"results": []}', '{"results": []} trailing', '{"results": [{"value": 1.5}]}<html>', '{"results": [{"value"', "null",
              '{"results": []}, {"results": []}', None, "", '{"meta": {}}', ' {"results": [{"value": 1.5}]} ']
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = {r.i: r.n for r in df.selectExpr("i", "body").select("i", decoded_results("body").alias("r")).selectExpr(
        "i", "case when r is not null then size(r) end as n").collect()}
    assert got == {0: 0, 1: None, 2: None, 3: None, 4: None, 5: None, 6: None, 7: None, 8: None, 9: 1}


def _clip(values, k=3.0):
    kept, rounds = list(values), 0
    while True:
        mean = math.fsum(kept) / len(kept) if min(kept) != max(kept) else kept[0]
        sd = math.sqrt(math.fsum((v - mean) ** 2 for v in kept) / len(kept))
        left = [v for v in kept if not abs(v - mean) > k * sd]
        if len(left) == len(kept):
            return len(kept), mean, sd
        kept = left


def test_leading_tab_in_execution_date(spark):
    df = spark.createDataFrame([("\t 2024-02-01T00:00",), ("2024-02-02 ",)], "execution_date string")
    assert sorted(r.day_text for r in runs.day_windows(df).collect()) == ["2024-02-01", "2024-02-02"]


def test_year_edges_with_offsets(spark):
    rows = [(1, "2023-12-31T23:30:00-05:00", "pm25", 1.0), (2, "2024-01-01T00:30:00+05:30", "pm25", 1.0),
            (3, "2025-01-01T00:30:00+05:30", "pm25", 1.0), (4, "2024-12-31T23:30:00-05:00", "pm25", 1.0)]
    df = spark.createDataFrame(rows, "locationId long, utc string, parameter string, value double")
    assert {r.locationId for r in hourly.latest_snapshot(df, "2024-06-01").collect()} == {1, 3}


def _rows(df):
    return sorted(map(str, df.collect()))
