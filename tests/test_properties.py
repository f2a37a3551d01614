"""Properties of the snapshot on random inputs, against a pure-Python computation."""

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensor_warehouse.operators import hourly

SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})")

# Invented time texts: valid instants in several spellings, year edges, and bad text.
TIMES = ["2024-03-05T04:00:00+00:00", "2024-03-05T04:00:00Z", "2024-03-05T09:30:00+05:30",
         "2024-03-05T04:59:59+00:00", "2024-03-05T05:00:00+00:00", "2023-12-31T23:59:59+00:00",
         "2024-01-01T05:30:00+05:30", "2024-12-31T23:59:59-01:00", "2024-02-30T10:00:00+00:00",
         "not-a-time", "", None]
ROWS = st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(TIMES), st.sampled_from(["pm25", "PM25", None]),
                 st.sampled_from([1.0, 2.5, 1.005, -999.0, 0.125, None]))


def parse(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def brute_snapshot(rows, year):
    facts = set()
    for loc, text, param, value in rows:
        t = parse(text)
        if loc is None or param is None or t is None or t.year != year:
            continue
        facts.add((loc, t, param, value))
    groups = defaultdict(list)
    for loc, t, param, value in facts:
        groups[(loc, t.replace(minute=0, second=0), param)].append(value)
    out = {}
    for key, values in groups.items():
        vals = [v for v in values if v is not None]
        if not vals:
            out[key] = None
            continue
        mean = Decimal(repr(sum(vals) / len(vals))).quantize(Decimal("1e-8"), ROUND_HALF_UP)
        out[key] = float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP))
    return out


def spark_snapshot(spark, rows, as_of, copies=1, partitions=None):
    df = spark.createDataFrame(rows * copies, "locationId bigint, utc string, parameter string, value double")
    if partitions:
        df = df.repartition(partitions)
    snap = hourly.latest_snapshot(df, as_of)
    return {(r.locationId, r.utc_timestamp, r.parameter): r.hourly_avg_value for r in snap.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROWS, min_size=0, max_size=40))
def test_snapshot_matches_brute_force(spark, rows):
    want = brute_snapshot(rows, 2024)
    assert spark_snapshot(spark, rows, "2024-06-30") == want
    assert spark_snapshot(spark, rows, "2024-06-30", copies=3, partitions=5) == want
