"""Unit normalisation of measurement values.

Stations report one parameter in several spellings or scales (``µg/m³`` and
``ug/m3``, ``mb`` and ``hpa``, Celsius ``c`` and Fahrenheit ``f``); averaging
them together silently mixes scales.  Each parameter has one canonical unit,
and each known reported unit a linear conversion ``canonical = value * scale
+ offset``.  The -999 sentinel is left as it is, so it stays recognisable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_warehouse.functions.rounding import round_mean
from sensor_warehouse.functions.timeparse import parse_instant, utc_hour
from sensor_warehouse.operators.facts import parse_stored, valid
from sensor_warehouse.operators.hourly import HOUR_KEY, hour_groups

SENTINEL = -999.0

# Canonical unit of each parameter, and the linear conversions from reported units:
# (parameter, reported unit, canonical unit, scale, offset).
CONVERSIONS = (
    ("pm1", "µg/m³", "µg/m³", 1.0, 0.0), ("pm1", "ug/m3", "µg/m³", 1.0, 0.0),
    ("pm10", "µg/m³", "µg/m³", 1.0, 0.0), ("pm10", "ug/m3", "µg/m³", 1.0, 0.0),
    ("pm25", "µg/m³", "µg/m³", 1.0, 0.0), ("pm25", "ug/m3", "µg/m³", 1.0, 0.0),
    ("um003", "particles/cm³", "particles/cm³", 1.0, 0.0),
    ("um005", "particles/cm³", "particles/cm³", 1.0, 0.0),
    ("um010", "particles/cm³", "particles/cm³", 1.0, 0.0),
    ("um025", "particles/cm³", "particles/cm³", 1.0, 0.0),
    ("um050", "particles/cm³", "particles/cm³", 1.0, 0.0),
    ("um100", "particles/cm³", "particles/cm³", 1.0, 0.0),
    ("temperature", "c", "c", 1.0, 0.0), ("temperature", "f", "c", 5.0 / 9.0, -160.0 / 9.0),
    ("humidity", "%", "%", 1.0, 0.0),
    ("pressure", "hpa", "hpa", 1.0, 0.0), ("pressure", "mb", "hpa", 1.0, 0.0),
)


# Units written in another way or on another scale, and the common unit.
COMMON_UNITS = {"f": "c", "mb": "hpa", "ug/m3": "µg/m³"}


def hourly_average_normalized(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Hourly means of the stored facts, Fahrenheit turned into Celsius.

    A series' unit is the newest one that ``sensors`` lists.  Both means are taken in one pass, so
    the unit joins the hourly means and not every reading.
    """
    celsius = F.when(F.col("value") == SENTINEL, F.col("value")).otherwise((F.col("value") - 32) * 5 / 9)
    hours = hour_groups(valid(parse_stored(readings)), utc_hour("utc"), "utc_timestamp").groupBy(*HOUR_KEY).agg(
        F.avg("value").alias("mean"), F.avg(celsius).alias("celsius"), F.count("*").alias("n_readings"))
    listed = sensors.where("unit IS NOT NULL").groupBy("locationId", "parameter").agg(
        F.max_by(F.lower("unit"), F.struct("listed_on", "entry_id")).alias("unit"))
    common = F.create_map(*[F.lit(x) for pair in COMMON_UNITS.items() for x in pair])
    mean = F.when(F.col("unit") == "f", F.col("celsius")).otherwise(F.col("mean"))
    return hours.join(listed, ["locationId", "parameter"], "left").select(
        *HOUR_KEY, F.coalesce(common[F.col("unit")], "unit").alias("unit"), round_mean(mean).alias("hourly_avg_value"),
        "n_readings")


def conversion_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(CONVERSIONS),
                                 "_param string, _unit string, canonical_unit string, _scale double, _offset double")


def normalized_readings(measurements: DataFrame) -> DataFrame:
    """Valid staged facts with values in their parameter's canonical unit.

    Parameter names are matched case-insensitively against the conversion
    table (the output keeps the text as reported).  Rows whose unit has no
    known conversion keep their value with ``converted`` false and a null
    ``canonical_unit``.
    """
    rows = measurements.select(
        "locationId", parse_instant(F.col("date.utc")).alias("utc"), "parameter", "value", "unit")
    rows = rows.where(F.col("locationId").isNotNull() & F.col("parameter").isNotNull() & F.col("utc").isNotNull())
    table = F.broadcast(conversion_table(measurements.sparkSession))
    cond = (F.lower(F.col("parameter")) == F.col("_param")) & (F.col("unit") == F.col("_unit"))
    joined = rows.join(table, cond, "left")
    known = F.col("_scale").isNotNull()
    convert = known & F.col("value").isNotNull() & (F.col("value") != SENTINEL)
    value = F.when(convert, F.col("value") * F.col("_scale") + F.col("_offset")).otherwise(F.col("value"))
    return joined.select("locationId", "utc", "parameter", value.alias("value"),
                         F.col("unit").alias("reported_unit"), "canonical_unit", known.alias("converted"))
