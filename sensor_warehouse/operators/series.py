"""Time-series reports over distinct valid facts.

Coarse groupings (per day, per series) first deduplicate facts on all four
columns -- a hash exchange that spreads even a dense station evenly -- and
then aggregate with map-side partial aggregation, so a hot station never
lands whole in one task.  Window functions run only on hourly aggregates,
whose size per series is bounded by the hours it spans, not by how many
readings it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensor_warehouse.functions.rounding import round_mean
from sensor_warehouse.functions.timeparse import as_date, utc_day, utc_hour
from sensor_warehouse.operators import facts as fx
from sensor_warehouse.operators import hourly
from sensor_warehouse.schemas import FACT_COLUMNS, KNOWN_PARAMETERS

SERIES = ("locationId", "parameter")


def _epoch(col: str) -> F.Column:
    return F.unix_seconds(F.col(col))


def daily_summary(facts: DataFrame) -> DataFrame:
    """Per (station, parameter, UTC day): counts, min, max and unrounded mean."""
    d = fx.distinct_facts(facts).withColumn("day", utc_day("utc"))
    return d.groupBy("locationId", "parameter", "day").agg(
        F.count("value").alias("n_values"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("n_nulls"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))


def unrounded_hourly(facts: DataFrame) -> DataFrame:
    """``locationId, utc_timestamp, parameter, mean, n_readings`` with the mean unrounded."""
    return hourly.hourly_means(facts, rounded=False)


def rolling_24h_mean(facts: DataFrame) -> DataFrame:
    """Trailing 24-hour mean of the hourly means of each series."""
    h = unrounded_hourly(facts).withColumn("_t", _epoch("utc_timestamp"))
    w = Window.partitionBy(*SERIES).orderBy("_t").rangeBetween(-23 * 3600, 0)
    return h.select("locationId", "utc_timestamp", "parameter",
                    F.avg("mean").over(w).alias("rolling_mean"),
                    F.count("mean").over(w).cast("int").alias("n_hours"))


def hourly_wide(facts: DataFrame) -> DataFrame:
    """One row per station and hour, one rounded-mean column per known parameter.

    Facts are hashed once on (station, hour); deduplication and the twelve
    conditional means run inside that exchange, so no separate pivot shuffle
    is needed.  Hours without a mean for any known parameter give no row.
    """
    known = facts.where(F.col("parameter").isin(*KNOWN_PARAMETERS))
    keyed = known.select(*FACT_COLUMNS, utc_hour("utc").alias("utc_timestamp"))
    deduped = keyed.repartition("locationId", "utc_timestamp").distinct()
    means = [round_mean(F.avg(F.when(F.col("parameter") == p, F.col("value")))).alias(p) for p in KNOWN_PARAMETERS]
    wide = deduped.groupBy("locationId", "utc_timestamp").agg(*means)
    return wide.where(F.greatest(*[F.col(p).isNotNull() for p in KNOWN_PARAMETERS]))


def top_stations_daily(facts: DataFrame, parameter: str = "pm25", places: int = 5) -> DataFrame:
    """Per UTC day, the stations with the highest daily mean of ``parameter``."""
    d = fx.distinct_facts(facts.where((F.col("parameter") == parameter) & F.col("value").isNotNull()))
    daily = d.groupBy("locationId", utc_day("utc").alias("day")).agg(F.avg("value").alias("mean_pm25"))
    w = Window.partitionBy("day").orderBy(F.col("mean_pm25").desc(), F.col("locationId").asc())
    ranked = daily.withColumn("place", F.row_number().over(w))
    return ranked.where(F.col("place") <= places).select("day", F.col("place").cast("int"), "locationId", "mean_pm25")


def series_completeness(facts: DataFrame) -> DataFrame:
    """Per series and UTC day: distinct readings and how many of 24 hours hold a value."""
    d = fx.distinct_facts(facts).withColumn("day", utc_day("utc"))
    # One bit for each hour of the day.
    hour_with_value = F.when(F.col("value").isNotNull(), F.call_function("shiftleft", F.lit(1), F.hour("utc")))
    out = d.groupBy("locationId", "parameter", "day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.coalesce(F.bit_count(F.bit_or(hour_with_value)), F.lit(0)).cast("int").alias("hours_covered"))
    return out.withColumn("completeness", F.col("hours_covered") / F.lit(24.0))


def missing_hours(facts: DataFrame) -> DataFrame:
    """UTC hours with no reading strictly inside each series' observed span."""
    hours = facts.select(*SERIES, utc_hour("utc").alias("h")).distinct()
    w = Window.partitionBy(*SERIES).orderBy("h")
    nxt = hours.withColumn("_next", F.lead("h").over(w))
    gaps = nxt.where(F.col("_next").isNotNull()).withColumn(
        "gap_hours", ((F.unix_seconds("_next") - F.unix_seconds("h")) / 3600 - 1).cast("int"))
    gaps = gaps.where(F.col("gap_hours") > 0)
    filled = gaps.select(*SERIES, "gap_hours", F.explode(F.sequence(
        F.col("h") + F.expr("INTERVAL 1 HOUR"), F.col("_next") - F.expr("INTERVAL 1 HOUR"),
        F.expr("INTERVAL 1 HOUR"))).alias("utc_timestamp"))
    return filled.select(*SERIES, "utc_timestamp", "gap_hours")


def gap_interpolation(facts: DataFrame, max_gap: int = 6) -> DataFrame:
    """Straight-line fill of runs of at most ``max_gap`` missing hours between measured hours."""
    measured = unrounded_hourly(facts).where(F.col("mean").isNotNull()).select(
        *SERIES, F.col("utc_timestamp").alias("t1"), F.col("mean").alias("v1"))
    w = Window.partitionBy(*SERIES).orderBy("t1")
    pairs = measured.withColumn("t2", F.lead("t1").over(w)).withColumn("v2", F.lead("v1").over(w))
    span = (F.unix_seconds("t2") - F.unix_seconds("t1")) / 3600
    pairs = pairs.where(F.col("t2").isNotNull() & (span > 1) & (span - 1 <= max_gap))
    filled = pairs.select(*SERIES, "t1", "v1", "t2", "v2", F.explode(F.sequence(
        F.col("t1") + F.expr("INTERVAL 1 HOUR"), F.col("t2") - F.expr("INTERVAL 1 HOUR"),
        F.expr("INTERVAL 1 HOUR"))).alias("utc_timestamp"))
    frac = ((F.unix_seconds("utc_timestamp") - F.unix_seconds("t1"))
            / (F.unix_seconds("t2") - F.unix_seconds("t1")))
    return filled.select(*SERIES, "utc_timestamp",
                         (F.col("v1") + (F.col("v2") - F.col("v1")) * frac).alias("filled_value"))


def diurnal_profile(facts: DataFrame) -> DataFrame:
    """Mean hourly mean per station, parameter and UTC hour of day."""
    h = unrounded_hourly(facts).where(F.col("mean").isNotNull())
    return h.groupBy("locationId", "parameter", F.hour("utc_timestamp").alias("hour_of_day")).agg(
        F.avg("mean").alias("mean_value"), F.count(F.lit(1)).alias("n_hours"))


def station_freshness(stored: DataFrame, staged: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Latest instant per station and parameter over stored and staged facts."""
    both = stored.select(*FACT_COLUMNS).unionByName(staged.select(*FACT_COLUMNS))
    last = both.groupBy(*SERIES).agg(F.max("utc").alias("last_seen"))
    return last.withColumn("days_stale",
                           F.datediff(F.lit(as_date(as_of)), utc_day("last_seen")).cast("int"))
