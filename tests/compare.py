"""Multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("stations", "measurements", "readings", "responses", "runs", "sensors")


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows_of_records(records, columns, places=6):
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in records)


def duckdb_rows(sql: str, folder: str, columns=None, places=6):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    data = cur.fetchall()
    cols = columns or names
    return rows_of_records([dict(zip(names, r)) for r in data], cols, places), names


def spark_rows(df, places=6):
    cols = df.columns
    return rows_of_records([r.asDict(recursive=True) for r in df.collect()], cols, places), cols


def _split(row):
    exact = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _grouped(counter):
    groups: dict = {}
    for row, n in counter.items():
        exact, floats = _split(row)
        groups.setdefault(exact, []).extend([floats] * n)
    return {k: sorted(v) for k, v in groups.items()}


def _close(a, b, rel=1e-9):
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=rel) for x, y in zip(a, b))


def assert_same_rows(got, want, rel=1e-9):
    """Multiset equality; non-float fields exact, floats within a relative tolerance."""
    g, w = _grouped(got), _grouped(want)
    missing = [k for k in w if k not in g or len(g[k]) != len(w[k])]
    extra = [k for k in g if k not in w]
    bad = [k for k in w if k in g and len(g[k]) == len(w[k])
           and not all(_close(a, b, rel) for a, b in zip(g[k], w[k]))]
    assert not missing and not extra and not bad, (
        f"{len(missing)} keys missing or miscounted, {len(extra)} extra, {len(bad)} differing; "
        f"missing {[(k, w[k][:2]) for k in missing[:3]]}, extra {[(k, g[k][:2]) for k in extra[:3]]}, "
        f"differing {[(k, g[k][:2], w[k][:2]) for k in bad[:3]]}")


def assert_same(df, sql: str, folder: str, places: int = 12):
    got, cols = spark_rows(df, places)
    want, names = duckdb_rows(sql, folder, None, places)
    assert [c.lower() for c in cols] == [c.lower() for c in names], (cols, names)
    assert_same_rows(got, want)
