"""Missing days of the stored facts as date ranges to fetch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensor_warehouse.functions.timeparse import parse_instant, text_in_days, utc_day


def backfill_ranges(pairs: DataFrame, readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Longest runs of days from ``start`` to ``end`` on which a pair has no reading.

    ``date_to`` is the day after the last one, as requests have it.  Only days with readings are
    listed, and the runs between neighbouring ones are missing; days without readings take no space.
    """
    stored = readings.where(text_in_days("utc", start, end)).select(
        "locationId", "parameter", utc_day(parse_instant("utc")).alias("day")).where(
        F.col("day").between(F.lit(start), F.lit(end))).distinct()
    known = stored.join(pairs.select("locationId", "parameter").distinct(), ["locationId", "parameter"], "left_semi")
    # The days before the first and after the last one close the open runs.
    edges = pairs.select("locationId", "parameter", F.explode(F.array(
        F.lit(start - dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=1)))).alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("locationId", "parameter").orderBy("day"))
    runs = known.unionByName(edges).select(
        "locationId", "parameter", F.date_add(before, 1).alias("date_from"), F.col("day").alias("date_to"))
    return runs.withColumn("n_days", F.date_diff("date_to", "date_from")).where(F.col("n_days") > 0)
