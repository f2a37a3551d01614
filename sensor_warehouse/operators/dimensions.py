"""Star-schema dimensions built from staged records, and the star join.

Each dimension keeps, per key, the attributes of its newest record: the
record with the latest parsed instant (unparseable instants rank lowest),
ties broken by the greatest attribute tuple.  ``max`` over a struct whose
first field is the instant expresses exactly that ranking, and it is a
partial aggregate, so a station with millions of records reduces map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.functions.paths import path_ingest_date
from sensor_warehouse.functions.rounding import round_mean
from sensor_warehouse.functions.timeparse import parse_instant, utc_day
from sensor_warehouse.operators.sizing import broadcast_if_small

CITY_ATTRIBUTES = ("location", "country", "latitude", "longitude", "entity", "sensorType", "city")
CITY_COLUMNS = ("locationId", "city", "location", "country", "latitude", "longitude", "entity", "sensorType")


def _ranking_struct() -> F.Column:
    """(instant, attributes...) of a record; ``max`` over it picks the newest record."""
    return F.struct(
        parse_instant(F.col("date.utc")).alias("instant"),
        "location", "country", F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"), "entity", "sensorType", "city")


def city_candidates(measurements: DataFrame) -> DataFrame:
    """Per record: ``locationId`` and its ranking struct."""
    m = measurements.where(F.col("locationId").isNotNull())
    return m.select("locationId", _ranking_struct().alias("best"))


def best_per_station(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("locationId").agg(F.max("best").alias("best"))


def city_rows(best: DataFrame) -> DataFrame:
    """Dimension rows from per-station ranking structs; city defaults to location."""
    return best.select("locationId", F.coalesce("best.city", "best.location").alias("city"),
                       "best.location", "best.country", "best.latitude", "best.longitude",
                       "best.entity", "best.sensorType")


def dim_city(measurements: DataFrame) -> DataFrame:
    return city_rows(best_per_station(city_candidates(measurements)))


def dim_parameter(measurements: DataFrame) -> DataFrame:
    """Per exact parameter text: the newest record's unit and the number of units seen."""
    m = measurements.where(F.col("parameter").isNotNull())
    agg = m.groupBy("parameter").agg(
        F.max(F.struct(parse_instant(F.col("date.utc")).alias("instant"), F.col("unit"))).alias("best"),
        F.count_distinct("unit").alias("n_units"))
    return agg.select("parameter", F.col("best.unit").alias("unit"), "n_units")


def star_join(facts: DataFrame, city: DataFrame, parameter: DataFrame) -> DataFrame:
    """Facts with station and parameter attributes; every fact kept (left joins)."""
    c = broadcast_if_small(city.select("locationId", "city", "country", "entity"))
    p = broadcast_if_small(parameter.select("parameter", "unit"))
    return facts.join(c, "locationId", "left").join(p, "parameter", "left").select(
        "locationId", "utc", "parameter", "value", "city", "country", "entity", "unit")


def city_trend(snapshot: DataFrame, city: DataFrame, grain: str = "day") -> DataFrame:
    """Mean of published hourly means per city, parameter and day (or other grain)."""
    c = broadcast_if_small(city.select("locationId", "city"))
    s = snapshot.join(c, "locationId", "left")
    bucket = utc_day("utc_timestamp") if grain == "day" else F.to_date(F.date_trunc(grain, "utc_timestamp"))
    out = s.groupBy("city", "parameter", bucket.alias("day")).agg(
        F.avg("hourly_avg_value").alias("_mean"), F.count_distinct("locationId").alias("n_stations"))
    return out.select("city", "parameter", "day", round_mean(F.col("_mean")).alias("avg_value"), "n_stations")


def trend_rollup(snapshot: DataFrame, city: DataFrame) -> DataFrame:
    """Means of published hourly means per city, country and overall, by day, month and year.

    All nine levels come from one table of daily sums per station, a fraction of the snapshot.
    ``country`` and ``city`` are null where the level leaves them out, and also where unknown.
    """
    days = snapshot.groupBy("locationId", "parameter", utc_day("utc_timestamp").alias("day")).agg(
        F.sum("hourly_avg_value").alias("total"), F.count("hourly_avg_value").alias("hours"))
    placed = days.join(broadcast_if_small(city.select("locationId", "country", "city")), "locationId", "left")
    dated = placed.withColumns({"month": F.to_date(F.date_trunc("month", "day")), "year": F.to_date(F.date_trunc("year", "day"))})
    places, periods = [["country", "city"], ["country"], []], ["day", "month", "year"]
    levels = [[F.col(c) for c in ("parameter", *place, period)] for place in places for period in periods]
    grouped = dated.groupingSets(levels, "parameter", "country", "city", "day", "month", "year").agg(
        F.when(F.grouping("country") == 1, "all").when(F.grouping("city") == 1, "country").otherwise("city").alias("place_level"),
        F.when(F.grouping("day") == 0, "day").when(F.grouping("month") == 0, "month").otherwise("year").alias("period_level"),
        (F.sum("total") / F.nullif(F.sum("hours"), F.lit(0))).alias("mean"), F.count_distinct("locationId").alias("n_stations"))
    return grouped.select("place_level", "country", "city", "period_level", F.coalesce("day", "month", "year").alias("period_start"),
                          "parameter", round_mean(F.col("mean")).alias("avg_value"), "n_stations")


def daily_candidates(measurements: DataFrame) -> DataFrame:
    """Best ranking struct per station and ingest day (``locationId, ingest_date, best``)."""
    m = measurements.where(F.col("locationId").isNotNull())
    ranked = m.select("locationId", "ingest_date", _ranking_struct().alias("best"))
    return ranked.groupBy("locationId", "ingest_date").agg(F.max("best").alias("best"))


def merge_city(current: DataFrame, day_best: DataFrame) -> DataFrame:
    """Upsert one day's per-station candidates (``locationId, best``) into the dimension.

    A station is inserted when first seen and replaced only when the day holds
    a record ranking higher; merging the same day again changes nothing.
    """
    incoming = day_best.withColumnRenamed("best", "_new")
    merged = current.join(incoming, "locationId", "full_outer")
    best = F.when(F.col("best").isNull(), F.col("_new")).when(F.col("_new").isNull(), F.col("best")) \
        .otherwise(F.greatest("best", "_new"))
    return merged.select("locationId", best.alias("best"))


def with_ingest_date(measurements: DataFrame) -> DataFrame:
    return measurements.withColumn("ingest_date", path_ingest_date("file_path"))
