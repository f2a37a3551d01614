"""Types of the API's fields on made-up replies, and missing days against a list of all days."""

import datetime as dt
import json
import random

from sensor_warehouse.operators.drift import field_types, merged_records, merged_schema
from sensor_warehouse.operators.gaps import backfill_ranges

FIRST, SECOND = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def replies(spark):
    records = [{"a": 1, "A": "x", "n": None, "o": {"p": 1.0, "q": None}, "list": [{"no": 1}], "mix": {"k": [1]}},
               {"a": 2.0, "o": {"p": 3}, "ingest_date": "text", "mix": True}, 7, {"big": 2 ** 70, "d.e": False, "e": {}}]
    bodies = [(FIRST, 200, json.dumps({"results": records[:1]})), (SECOND, 200, json.dumps({"results": records[1:] + records[1:2]})),
              (FIRST, 200, json.dumps({"results": records})[:-2]), (FIRST, 500, json.dumps({"results": records})),
              (FIRST, 200, '{"results": {"a": 1}}'), (FIRST, 200, "[1]"), (FIRST, 200, None), (FIRST, 200, '{"results": [{"a": NaN}]}'),
              (FIRST, 200, '{"results": []}')]
    return spark.createDataFrame(bodies, "ingest_date date, status int, body string")


def test_field_types(spark):
    rows = {(r.ingest_date, ".".join(r.path), r.type, r.n_records, r.merged_type) for r in field_types(replies(spark)).collect()}
    assert rows == {
        (FIRST, "a", "integer", 1, "decimal"), (SECOND, "a", "decimal", 2, "decimal"), (FIRST, "A", "string", 1, "string"),
        (FIRST, "n", "null", 1, "null"), (FIRST, "o", "object", 1, "object"), (SECOND, "o", "object", 2, "object"),
        (FIRST, "o.p", "decimal", 1, "decimal"), (SECOND, "o.p", "integer", 2, "decimal"), (FIRST, "o.q", "null", 1, "null"),
        (FIRST, "list", "array", 1, "array"), (FIRST, "mix", "object", 1, "string"), (FIRST, "mix.k", "array", 1, "array"),
        (SECOND, "mix", "boolean", 2, "string"), (SECOND, "ingest_date", "string", 2, "string"), (SECOND, "big", "integer", 1, "integer"),
        (SECOND, "d.e", "boolean", 1, "boolean"), (SECOND, "e", "object", 1, "object")}


def test_records_in_one_schema(spark, tmp_path):
    types = {tuple(r.path): r.merged_type for r in field_types(replies(spark)).collect()}
    merged_records(replies(spark), merged_schema(types)).write.partitionBy("ingest_date").parquet(f"{tmp_path}/merged")
    rows = spark.read.parquet(f"{tmp_path}/merged").orderBy("ingest_date", "a").collect()
    assert len(rows) == 4
    first = rows[0].asDict(recursive=True)
    assert (first["a_2"] if first["a_2"] == 1.0 else first["a"]) == 1.0 and first["o"] == {"p": 1.0, "q": None}
    assert json.loads(first["mix"]) == {"k": [1]} and json.loads(first["list"]) == [{"no": 1}]
    assert sorted(r["ingest_date_2"] or "" for r in rows) == ["", "", "text", "text"]


def test_ranges_hold_exactly_the_missing_days(spark):
    rng, start, end = random.Random(1), dt.date(2024, 2, 27), dt.date(2024, 3, 9)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    have = {(s, "pm1"): rng.sample([start - dt.timedelta(days=1), *days, end + dt.timedelta(days=1)], s) for s in range(13)}
    rows = [(s, f"{d}T{rng.randrange(24):02}:00:00Z", p, None) for (s, p), own in have.items() for d in own for _ in range(2)]
    rows += [(0, "2024-03-01T01:00:00+05:30", "pm1", 1.0), (1, "bad", "pm1", 1.0), (99, "2024-03-01T01:00:00Z", "pm1", 1.0)]
    have[0, "pm1"] = [dt.date(2024, 2, 29)]
    pairs = spark.createDataFrame([k for k in have for _ in range(2)], "locationId long, parameter string")
    found = backfill_ranges(pairs, spark.createDataFrame(rows, "locationId long, utc string, parameter string, value double"), start, end).collect()
    for (station, _), own in have.items():
        ranges = sorted((r.date_from, r.date_to, r.n_days) for r in found if r.locationId == station)
        missing = [a + dt.timedelta(days=i) for a, b, n in ranges for i in range(n)]
        assert missing == [d for d in days if d not in own]
        assert all((b - a).days == n for a, b, n in ranges) and all(x[1] < y[0] for x, y in zip(ranges, ranges[1:]))
    assert {r.locationId for r in found} <= {k[0] for k in have}
