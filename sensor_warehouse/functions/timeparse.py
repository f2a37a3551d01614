"""Instant parsing and UTC calendar helpers.

Reading instants are ISO-8601 text with whole seconds and either ``Z`` or a
``+HH:MM``/``-HH:MM`` offset.  Anything else -- empty text, ``not-a-time``,
impossible dates such as 30 February, day-first dates -- is not an instant.
Parsing uses Spark's strict formatter, so bad text becomes null instead of
failing the job, and the same instant written with different offsets maps to
the same timestamp.  Calendar helpers assume the session zone is UTC
(see :func:`sensor_warehouse.session.ensure_utc`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text with offset -> UTC timestamp, null when it does not parse."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(col, F.lit(ISO_INSTANT_PATTERN))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def year_bounds(as_of: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC range [1 Jan, next 1 Jan) of the calendar year of ``as_of``."""
    year = as_date(as_of).year
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def text_in_days(text: Column | str, start: dt.date, end: dt.date, margin: int = 1) -> Column:
    """Range on ISO-8601 text that holds every instant of the days ``start`` to ``end``, whatever its offset.

    It is a comparison of the stored text, so scans can skip other days.
    """
    col = F.col(text) if isinstance(text, str) else text
    return ((col >= (start - dt.timedelta(days=margin)).isoformat())
            & (col < (end + dt.timedelta(days=margin + 1)).isoformat()))


def text_near_year(text: Column | str, as_of: str | dt.date, days: int = 1) -> Column:
    """Range on ISO-8601 text that holds every instant of the year, whatever its offset."""
    lo, hi = year_bounds(as_of)
    return text_in_days(text, lo.date(), hi.date() - dt.timedelta(days=1), days)


def in_year(ts: Column | str, as_of: str | dt.date) -> Column:
    """Range predicate for the UTC calendar year of ``as_of``.

    A range on the raw column (instead of ``year(ts) = y``) can be pushed to
    the scan and prunes ``utc_date`` partitions.
    """
    lo, hi = year_bounds(as_of)
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= F.lit(lo)) & (col < F.lit(hi))
