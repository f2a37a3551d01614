"""Hourly means per station, parameter and hour -- the published snapshot.

Distinct facts are grouped by ``(locationId, hour, parameter)``.  Both the
deduplication and the mean are keyed by a superset of the hour key, so the
input is hash-partitioned once on the hour key and both aggregations run
inside that one exchange.  A dense station spreads over its hours, so no
single task receives a whole station.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.functions.rounding import round_mean
from sensor_warehouse.functions.timeparse import in_year, text_near_year, utc_hour, year_bounds
from sensor_warehouse.operators.facts import parse_stored, valid
from sensor_warehouse.operators.sizing import tasks_for
from sensor_warehouse.schemas import FACT_COLUMNS

HOUR_KEY = ("locationId", "utc_timestamp", "parameter")


def current_year(facts: DataFrame, as_of: str | dt.date, column: str = "utc") -> DataFrame:
    """Rows whose instant lies in the UTC calendar year of ``as_of``.

    On the stored fact table the same range is also applied to the
    ``utc_date`` partition column, so only that year's partitions are listed
    and read.
    """
    out = facts.where(in_year(column, as_of))
    if "utc_date" in facts.columns:
        lo, hi = year_bounds(as_of)
        out = out.where((F.col("utc_date") >= F.lit(lo.date())) & (F.col("utc_date") < F.lit(hi.date())))
    return out


def hour_groups(facts: DataFrame, hour: Column, hour_name: str) -> DataFrame:
    """Distinct facts with their hour, clustered by ``(locationId, hour, parameter)``."""
    keyed = facts.select(*FACT_COLUMNS, hour.alias(hour_name))
    key = ("locationId", hour_name, "parameter")
    # The hour is a function of ``utc``, so deduplicating on all five columns
    # equals deduplicating the facts, and the hour-key exchange serves both
    # this aggregation and the mean.
    return keyed.repartition(tasks_for(facts), *key).distinct()


def hourly_means(facts: DataFrame, hour: Column | None = None, hour_name: str = "utc_timestamp",
                 rounded: bool = True) -> DataFrame:
    """Mean of non-null values per hour group of *valid* facts, deduplicated.

    ``facts`` must already be valid (keys and instant present).  Returns
    ``locationId, <hour_name>, parameter, mean, n_readings`` where ``mean`` is
    rounded for publishing unless ``rounded`` is false and ``n_readings``
    counts distinct facts, null values included.
    """
    hour = utc_hour("utc") if hour is None else hour
    grouped = hour_groups(facts, hour, hour_name).groupBy("locationId", hour_name, "parameter")
    out = grouped.agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n_readings"))
    if rounded:
        out = out.withColumn("mean", round_mean(F.col("mean")))
    return out


def hourly_average(readings: DataFrame) -> DataFrame:
    """Rounded hourly mean and reading count over the whole stored table."""
    means = hourly_means(valid(parse_stored(readings)))
    return means.select("locationId", "utc_timestamp", "parameter",
                        F.col("mean").alias("hourly_avg_value"), "n_readings")


def snapshot_from_facts(facts: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The published snapshot: hourly means of ``as_of``'s UTC year from valid facts."""
    means = hourly_means(current_year(facts, as_of))
    return means.select("locationId", "utc_timestamp", "parameter",
                        F.col("mean").alias("hourly_avg_value"))


def latest_snapshot(readings: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Snapshot from the stored table (time text parsed here)."""
    return snapshot_from_facts(valid(parse_stored(readings.where(text_near_year("utc", as_of)))), as_of)


def local_hour_average(readings: DataFrame, tz: str, as_of: str | dt.date) -> DataFrame:
    """Hourly means aligned to local clock hours of ``tz``.

    Keeps facts whose local date falls in ``as_of``'s year; ``hour_start`` is
    the UTC instant at which the local hour begins (``:30`` for UTC+05:30).
    """
    year = dt.date.fromisoformat(str(as_of)[:10]).year
    # The text's own offset and the zone's each move an instant by less than a day.
    facts = valid(parse_stored(readings.where(text_near_year("utc", as_of, days=2))))
    local = F.from_utc_timestamp("utc", tz)
    facts = facts.where(F.year(local) == year)
    hour = F.to_utc_timestamp(F.date_trunc("hour", F.from_utc_timestamp("utc", tz)), tz)
    means = hourly_means(facts, hour=hour, hour_name="hour_start")
    return means.select("locationId", "hour_start", "parameter", F.col("mean").alias("hourly_avg_value"))
