"""Records saved from damaged replies, against a search for the longest text that can still become JSON."""

import datetime as dt
import json
import random

import pytest

from sensor_warehouse.functions.cut_json import whole_records
from sensor_warehouse.operators import replies
from sensor_warehouse.operators.recovery import is_json

#: Made-up replies whose texts hold brackets, quotes and escapes.
RECORDS = [{"locationId": 7, "location": 'a "]}" \\ {b', "value": 1.5, "date": {"utc": "2024-03-20T00:30:00+00:00"}},
           {"locationId": "7", "location": "Ūrmila\n\U0001f32b", "value": 2, "unit": None, "tags": [{"x": []}]},
           5, {}, {"value": True, "parameter": 3, "date": "2024"}]
REPLY = {"meta": {"results": [{"no": 1}], "page": 1}, "results": RECORDS, "more": [1, {"a": 2}]}


@pytest.mark.parametrize("layout", [{}, {"indent": 1}, {"ensure_ascii": False, "separators": (",", ":")}])
def test_every_cut(layout):
    text = json.dumps(REPLY, **layout)
    # Ends of the records, by decoding each where it starts.
    ends, at = [], text.index("[", text.index('"results"', text.index('"page"'))) + 1
    for _ in RECORDS:
        at = next(i for i in range(at, len(text)) if text[i] not in " ,\n")
        at = json.JSONDecoder().raw_decode(text, at)[1]
        ends.append(at)
    whole = [(i + 1, r, end) for i, (r, end) in enumerate(zip(RECORDS, ends, strict=True)) if isinstance(r, dict)]
    assert whole_records(text) is None
    for cut in range(len(text)):
        want = [(i, r) for i, r, end in whole if end <= cut]
        assert whole_records(text[:cut]) == want
        # A sign that can't stand outside a string damages the text at its place.
        assert (whole_records(text[:cut] + "\x01" + text[cut:])) == want


@pytest.mark.parametrize("text,places", [
    ("", []), ("<html>", []), ("[1, 2", []), ('{"results": [{"a": 1} {"a": 2}]}', [1]), ('{"results": [{"a": 01}]}', []),
    ('{"results": [{"a": NaN}]}', []), ('{"results": [{}]} x', [1]), ("{'results': [{}]}", []), ('{"results": [{}],}', [1]),
    ('{"results": [{}, {}], "results": [{}', [1]), ('{"results": [{}, ' + "[" * 200_000, [1]), ('{"results": {"a": [{}]}', []),
])
def test_damage(text, places):
    assert [i for i, _ in whole_records(text)] == places


def test_spark_passes_on_all_damaged_texts(spark):
    rng, valid = random.Random(3), json.dumps(REPLY)
    texts = [valid, " {} ", "1", '{"a":1},2', "{} x", "", "NaN", "{'a': 1}", "[01]", '"\t"', "null,null", '{"a":1,}']
    for _ in range(300):
        at = rng.randrange(len(valid))
        texts.append(valid[:at] + rng.choice(['"', "{", "]", "x", ",", " ", "0", "\\"]) + valid[at + rng.randrange(2):])
    rows = spark.createDataFrame([(t,) for t in texts], "body string").select("body", is_json("body").alias("fine")).collect()
    assert all(whole_records(r.body) is None for r in rows if r.fine) and rows[0].fine
