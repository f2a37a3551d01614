"""Station and parameter dimensions, the star join and the dashboard trend."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_warehouse.functions.timeparse import as_date
from sensor_warehouse.operators import as_of as history
from sensor_warehouse.operators import dimensions as dm
from sensor_warehouse.operators import facts as fx
from sensor_warehouse.operators import hourly
from sensor_warehouse.plans.publishing import LATEST_SNAPSHOT_SQL
from sensor_warehouse.plans.sqlparts import STAGED_FACTS, STORED_FACTS, parsed, rounded
from sensor_warehouse.session import ensure_utc, scratch_folder
from sensor_warehouse.sources.tables import read_table


def dim_city(spark: SparkSession, tables: str) -> DataFrame:
    """One row per station with the attributes of its newest staged record."""
    ensure_utc(spark)
    return dm.dim_city(read_table(spark, tables, "measurements"))


_CITY_RANKED = f"""
SELECT *, row_number() OVER (PARTITION BY locationId ORDER BY instant DESC NULLS LAST, location DESC NULLS LAST,
    country DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, entity DESC NULLS LAST,
    sensorType DESC NULLS LAST, city DESC NULLS LAST) AS rn
FROM (SELECT locationId, {parsed('date.utc')} AS instant, location, country, coordinates.latitude AS latitude,
             coordinates.longitude AS longitude, entity, sensorType, city
      FROM measurements WHERE locationId IS NOT NULL)
"""

DIM_CITY_SQL = f"""
SELECT locationId, coalesce(city, location) AS city, location, country, latitude, longitude, entity, sensorType
FROM ({_CITY_RANKED}) WHERE rn = 1
"""


def dim_parameter(spark: SparkSession, tables: str) -> DataFrame:
    """One row per parameter text with its newest unit and number of units seen."""
    ensure_utc(spark)
    return dm.dim_parameter(read_table(spark, tables, "measurements"))


DIM_PARAMETER_SQL = f"""
WITH r AS (SELECT parameter, unit,
                  row_number() OVER (PARTITION BY parameter ORDER BY {parsed('date.utc')} DESC NULLS LAST,
                                     unit DESC NULLS LAST) AS rn
           FROM measurements WHERE parameter IS NOT NULL),
n AS (SELECT parameter, count(DISTINCT unit) AS n_units FROM measurements WHERE parameter IS NOT NULL GROUP BY 1)
SELECT r.parameter, r.unit, n.n_units FROM r JOIN n ON r.parameter = n.parameter WHERE rn = 1
"""


def star_join(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct valid facts with station and parameter attributes attached."""
    ensure_utc(spark)
    m = read_table(spark, tables, "measurements")
    facts = fx.valid_stored_facts(read_table(spark, tables, "readings"))
    return dm.star_join(facts, dm.dim_city(m), dm.dim_parameter(m))


STAR_JOIN_SQL = f"""
WITH c AS ({DIM_CITY_SQL}), p AS ({DIM_PARAMETER_SQL})
SELECT f.locationId, f.utc, f.parameter, f.value, c.city, c.country, c.entity, p.unit
FROM ({STORED_FACTS}) f LEFT JOIN c ON f.locationId = c.locationId LEFT JOIN p ON f.parameter = p.parameter
"""


def star_join_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Every fact with the place and unit valid at its time, so that moved stations keep their history."""
    return history.star_join_as_of(read_table(spark, tables, "readings"), read_table(spark, tables, "measurements"))


STAR_JOIN_AS_OF_SQL = f"""
WITH f AS ({STORED_FACTS} UNION {STAGED_FACTS}),
r AS (SELECT locationId, parameter, {parsed('date.utc')} AS utc, coalesce(city, location) AS city,
             coordinates.latitude AS latitude, coordinates.longitude AS longitude, unit FROM measurements
      WHERE locationId IS NOT NULL AND parameter IS NOT NULL AND {parsed('date.utc')} IS NOT NULL),
p AS (SELECT locationId, utc, city, latitude, longitude FROM r
      QUALIFY row_number() OVER (PARTITION BY locationId, utc ORDER BY city DESC NULLS LAST, latitude DESC NULLS LAST,
                                 longitude DESC NULLS LAST) = 1),
u AS (SELECT locationId, parameter, utc, max(unit) AS unit FROM r GROUP BY 1, 2, 3)
SELECT f.locationId, f.utc, f.parameter, f.value, p.city, p.latitude, p.longitude, u.unit
FROM f ASOF LEFT JOIN p ON f.locationId = p.locationId AND f.utc >= p.utc
ASOF LEFT JOIN u ON f.locationId = u.locationId AND f.parameter = u.parameter AND f.utc >= u.utc
"""


def city_trend(spark: SparkSession, tables: str, as_of: str | dt.date = "2024-03-10",
               grain: str = "day") -> DataFrame:
    """Daily mean of the published hourly means per city and parameter."""
    ensure_utc(spark)
    snap = hourly.latest_snapshot(read_table(spark, tables, "readings"), as_of)
    return dm.city_trend(snap, dm.dim_city(read_table(spark, tables, "measurements")), grain)


CITY_TREND_SQL = f"""
WITH s AS ({LATEST_SNAPSHOT_SQL}), c AS ({DIM_CITY_SQL})
SELECT c.city, s.parameter, CAST(s.utc_timestamp AS DATE) AS day, {rounded('avg(s.hourly_avg_value)')} AS avg_value,
       count(DISTINCT s.locationId) AS n_stations
FROM s LEFT JOIN c ON s.locationId = c.locationId GROUP BY 1, 2, 3
"""


def trend_rollup(spark: SparkSession, tables: str, as_of: str | dt.date = "2024-03-10") -> DataFrame:
    """Trends per city, country and overall by day, month and year, for drilling up and down."""
    ensure_utc(spark)
    snap = hourly.latest_snapshot(read_table(spark, tables, "readings"), as_of)
    return dm.trend_rollup(snap, dm.dim_city(read_table(spark, tables, "measurements")))


TREND_ROLLUP_SQL = f"""
WITH s AS (SELECT s.*, c.country, c.city FROM ({LATEST_SNAPSHOT_SQL}) s LEFT JOIN ({DIM_CITY_SQL}) c ON s.locationId = c.locationId)
SELECT place_level, CASE WHEN place_level <> 'all' THEN country END AS country, CASE WHEN place_level = 'city' THEN city END AS city,
       period_level, CAST(date_trunc(period_level, utc_timestamp) AS DATE) AS period_start, parameter,
       {rounded('avg(hourly_avg_value)')} AS avg_value, count(DISTINCT locationId) AS n_stations
FROM s, (VALUES ('city'), ('country'), ('all')) a(place_level), (VALUES ('day'), ('month'), ('year')) b(period_level)
GROUP BY 1, 2, 3, 4, 5, 6
"""


def dim_city_merge(spark: SparkSession, tables: str, initial_end: str | dt.date = "2024-03-12",
                   folder: str | None = None) -> DataFrame:
    """Build the station dimension from early ingest days, then merge each later day in order.

    One aggregation pass ranks every station's records per ingest day; each
    merge then upserts only that day's candidates.  Every merge writes a new
    version of the dimension below a folder of the run's own, so earlier runs
    stay intact and a rerun gives the same rows.
    """
    ensure_utc(spark)
    root = f"{folder}/{uuid.uuid4().hex[:12]}" if folder else scratch_folder(spark, "dim-city")
    m = dm.with_ingest_date(read_table(spark, tables, "measurements"))
    cutoff = as_date(initial_end)
    daily = dm.daily_candidates(m).checkpoint(eager=True)
    current_path = f"{root}/initial"
    initial = daily.where(F.col("ingest_date") <= F.lit(cutoff)).groupBy("locationId").agg(F.max("best").alias("best"))
    initial.write.parquet(current_path)
    later_days = [r["ingest_date"] for r in
                  daily.where(F.col("ingest_date") > F.lit(cutoff)).select("ingest_date").distinct()
                  .orderBy("ingest_date").collect()]
    for day in later_days:
        current = spark.read.parquet(current_path)
        merged = dm.merge_city(current, daily.where(F.col("ingest_date") == F.lit(day)).drop("ingest_date"))
        current_path = f"{root}/{day.isoformat()}"
        merged.write.parquet(current_path)
    return dm.city_rows(spark.read.parquet(current_path))
