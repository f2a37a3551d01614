"""Parsing of staging paths ``yyyy/MM/dd/{station}/{parameter}.json``.

A staged file's path records the request it answered: the ingest (run) day,
the station and the parameter.  The path, not the record, decides whether a
file belongs to a catalogued pair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_PATH = r"(?:^|/)(\d{4})/(\d{2})/(\d{2})/([^/]+)/([^/]+)\.json$"


def _part(path: Column, idx: int) -> Column:
    return F.regexp_extract(path, _PATH, idx)


def path_ingest_date(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    text = F.concat_ws("-", _part(p, 1), _part(p, 2), _part(p, 3))
    return F.try_to_date(text, "yyyy-MM-dd")


def path_in_days(path: Column | str, start: dt.date, end: dt.date) -> Column:
    """Range on the path text, which begins with the ingest day, so scans can skip other days."""
    p = F.col(path) if isinstance(path, str) else path
    return (p >= start.strftime("%Y/%m/%d")) & (p < (end + dt.timedelta(days=1)).strftime("%Y/%m/%d"))


def path_station(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return _part(p, 4).try_cast("bigint")


def path_parameter(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    raw = _part(p, 5)
    return F.when(raw != "", raw)


def staged_path(ingest_date: Column | str, station: Column | str, parameter: Column | str) -> Column:
    """Relative staging path of a request: ``yyyy/MM/dd/{station}/{parameter}.json``."""
    d = F.col(ingest_date) if isinstance(ingest_date, str) else ingest_date
    s = F.col(station) if isinstance(station, str) else station
    p = F.col(parameter) if isinstance(parameter, str) else parameter
    return F.concat(F.date_format(d, "yyyy/MM/dd"), F.lit("/"), s.cast("string"), F.lit("/"), p, F.lit(".json"))
