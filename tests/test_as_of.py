"""Places and units valid at the time of a fact, against a search through all records."""

import datetime as dt
import random

from sensor_warehouse.operators.as_of import star_join_as_of
from sensor_warehouse.schemas import STAGED


def text(t):
    return t.strftime("%Y-%m-%dT%H:%M:%S+00:00")


def record(station, t, parameter, value, city, latitude, unit):
    place = None if latitude is None else {"latitude": latitude, "longitude": -latitude}
    return {"file_path": "x", "locationId": station, "parameter": parameter, "value": value, "unit": unit, "city": city,
            "location": "fallback", "coordinates": place, "date": {"utc": t and text(t), "local": None}}


def newest(records, t, columns):
    """Greatest values among the newest records at or before ``t``, nulls lowest."""
    seen = [r for r in records if r[0] <= t]
    rank = lambda values: tuple((v is not None, v if v is not None else 0) for v in values)
    return max(seen, key=lambda r: (r[0], rank(r[1:])))[1:] if seen else (None,) * columns


def test_matches_a_search_through_all_records(spark):
    rng, start = random.Random(8), dt.datetime(2024, 1, 30)
    at = lambda: start + dt.timedelta(hours=6 * rng.randrange(40))
    cities, units = [None, "Agra", "agra", "Ōta", "Pune"], [None, "c", "f"]
    records = [record(rng.choice([1, 1, 1, 2]), at(), rng.choice("ab"), rng.choice([None, 1.0, 2.0]), rng.choice(cities),
                      rng.choice([None, 1.5, 20.0]), rng.choice(units)) for _ in range(90)]
    records += [record(1, None, "a", 1.0, "never", 1.0, "never"), record(None, at(), "a", 1.0, "never", 1.0, "never")]
    stored = [(rng.choice([1, 2, 3]), text(at()), rng.choice("abc"), rng.choice([None, 1.0])) for _ in range(120)]
    stored += [(1, "not-a-time", "a", 1.0), (None, text(at()), "a", 1.0), (1, None, "a", 1.0)]

    parse = lambda s: dt.datetime.fromisoformat(s).replace(tzinfo=None)
    good = [r for r in records if r["locationId"] and r["date"]["utc"]]
    facts = {(r["locationId"], parse(r["date"]["utc"]), r["parameter"], r["value"]) for r in good}
    facts |= {(s, parse(t), p, v) for s, t, p, v in stored if s and t and t[0] == "2"}
    want = set()
    for s, t, p, v in facts:
        places = [(parse(r["date"]["utc"]), r["city"] or "fallback", *([None] * 2 if r["coordinates"] is None else r["coordinates"].values()))
                  for r in good if r["locationId"] == s]
        named = [(parse(r["date"]["utc"]), r["unit"]) for r in good if (r["locationId"], r["parameter"]) == (s, p)]
        want.add((s, t, p, v, *newest(places, t, 3), *newest(named, t, 1)))
    got = star_join_as_of(spark.createDataFrame(stored, "locationId long, utc string, parameter string, value double"),
                          spark.createDataFrame(records, STAGED)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_facts_are_regrouped_once(spark, sf001):
    rows = star_join_as_of(spark.read.parquet(f"{sf001}/readings.parquet"), spark.read.parquet(f"{sf001}/measurements.parquet"))
    plan = rows._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    # One exchange for the joined rows, three for the small table of days.
    assert plan.count("Exchange hashpartitioning") <= 4 and "Join" not in plan
