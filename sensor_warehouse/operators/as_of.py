"""Facts with the place and unit that were valid at their time.

A station's place and unit are those of its newest record at or before the fact.  Facts and records
go into one table, and a running maximum over time finds that record, so no fact is ever compared
with a list of records.  The windows hold one station and day; what was valid when a day began
comes from a small table of each day's newest records.  A station with a third of all rows is thus
spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensor_warehouse.functions.timeparse import parse_instant, utc_day
from sensor_warehouse.operators.facts import parse_stored, valid
from sensor_warehouse.operators.sizing import tasks_for


def _records(measurements: DataFrame) -> DataFrame:
    """Valid staged facts, each with the place and the unit that its record states."""
    rows = measurements.select(
        "locationId", parse_instant(F.col("date.utc")).alias("utc"), "parameter", "value", "unit",
        F.coalesce("city", "location").alias("city"), "coordinates.latitude", "coordinates.longitude")
    return valid(rows).select(
        "locationId", "utc", "parameter", "value", F.struct("utc", "city", "latitude", "longitude").alias("place"),
        F.struct("utc", "unit").alias("measured_in"))


def _at_day_start(rows: DataFrame) -> DataFrame:
    """Place and unit valid before each day that has rows, as rows without a time."""
    daily = rows.groupBy("locationId", "parameter", "day").agg(
        F.max("place").alias("place"), F.max("measured_in").alias("measured_in"))
    number = F.unix_date("day")
    of_station = Window.partitionBy("locationId").orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    of_series = Window.partitionBy("locationId", "parameter").orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    return daily.select("locationId", "parameter", "day", F.max("place").over(of_station).alias("place"),
                        F.max("measured_in").over(of_series).alias("measured_in"))


def star_join_as_of(readings: DataFrame, measurements: DataFrame) -> DataFrame:
    """Distinct stored and staged facts with the station's place and the series' unit at their time.

    Of records of one instant the greatest place and the greatest unit count, nulls lowest.  Facts
    older than every record have nulls, and later records never change a fact's row.
    """
    rows = valid(parse_stored(readings)).unionByName(_records(measurements), allowMissingColumns=True)
    rows = rows.withColumn("day", utc_day("utc"))
    known = rows.unionByName(_at_day_start(rows), allowMissingColumns=True)
    known = known.repartition(tasks_for(rows), "locationId", "day")
    # Rows without a time sort first; rows of one instant see each other.
    of_station = Window.partitionBy("locationId", "day").orderBy("utc")
    of_series = Window.partitionBy("locationId", "day", "parameter").orderBy("utc")
    joined = (known.withColumn("place", F.max("place").over(of_station))
              .withColumn("measured_in", F.max("measured_in").over(of_series)).where(F.col("utc").isNotNull()))
    columns = ["locationId", "utc", "parameter", "value", "place.city", "place.latitude", "place.longitude", "measured_in.unit"]
    return joined.select("day", *columns).distinct().drop("day")
