"""Time-series reports over the stored facts, the grains dashboards read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensor_warehouse.operators import facts as fx
from sensor_warehouse.operators import series as sr
from sensor_warehouse.plans.sqlparts import STAGED_FACTS, STORED_FACTS, parsed, rounded
from sensor_warehouse.schemas import KNOWN_PARAMETERS
from sensor_warehouse.session import ensure_utc
from sensor_warehouse.sources.tables import read_table


def _facts(spark: SparkSession, tables: str) -> DataFrame:
    ensure_utc(spark)
    return fx.valid(fx.parse_stored(read_table(spark, tables, "readings")))


_HOURLY_UNROUNDED = (f"SELECT locationId, date_trunc('hour', utc) AS utc_timestamp, parameter, avg(value) AS m "
                     f"FROM ({STORED_FACTS}) GROUP BY 1, 2, 3")


def daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Daily count, nulls, min, max and mean per station and parameter."""
    return sr.daily_summary(_facts(spark, tables))


DAILY_SUMMARY_SQL = f"""
SELECT locationId, parameter, CAST(utc AS DATE) AS day, count(value) AS n_values,
       count(*) FILTER (WHERE value IS NULL) AS n_nulls, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM ({STORED_FACTS}) GROUP BY 1, 2, 3
"""


def rolling_24h_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing 24-hour mean of hourly means per series."""
    return sr.rolling_24h_mean(_facts(spark, tables))


ROLLING_24H_MEAN_SQL = f"""
WITH h AS ({_HOURLY_UNROUNDED})
SELECT a.locationId, a.utc_timestamp, a.parameter, avg(b.m) AS rolling_mean, CAST(count(b.m) AS INTEGER) AS n_hours
FROM h a JOIN h b ON a.locationId = b.locationId AND a.parameter = b.parameter
 AND b.utc_timestamp > a.utc_timestamp - INTERVAL 24 HOUR AND b.utc_timestamp <= a.utc_timestamp
GROUP BY 1, 2, 3
"""


def hourly_wide(spark: SparkSession, tables: str) -> DataFrame:
    """One row per station and hour with a column per known parameter."""
    return sr.hourly_wide(_facts(spark, tables))


HOURLY_WIDE_SQL = f"""
WITH h AS (SELECT locationId, date_trunc('hour', utc) AS t, parameter, {rounded('avg(value)')} AS m
           FROM ({STORED_FACTS}) GROUP BY 1, 2, 3)
SELECT locationId, t AS utc_timestamp,
       {', '.join(f"max(m) FILTER (WHERE parameter = '{p}') AS {p}" for p in KNOWN_PARAMETERS)}
FROM h WHERE m IS NOT NULL AND parameter IN ({', '.join(f"'{p}'" for p in KNOWN_PARAMETERS)})
GROUP BY 1, 2
"""


def top_stations_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day, the five stations with the highest daily mean pm25."""
    return sr.top_stations_daily(_facts(spark, tables))


TOP_STATIONS_DAILY_SQL = f"""
WITH d AS (SELECT locationId, CAST(utc AS DATE) AS day, avg(value) AS mean_pm25
           FROM ({STORED_FACTS}) WHERE parameter = 'pm25' AND value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY mean_pm25 DESC, locationId) AS place FROM d)
SELECT day, CAST(place AS INTEGER) AS place, locationId, mean_pm25 FROM r WHERE place <= 5
"""


def series_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Per series and day: distinct readings and the share of 24 hours with a value."""
    return sr.series_completeness(_facts(spark, tables))


SERIES_COMPLETENESS_SQL = f"""
SELECT locationId, parameter, CAST(utc AS DATE) AS day, count(*) AS n_readings,
       CAST(count(DISTINCT CASE WHEN value IS NOT NULL THEN date_trunc('hour', utc) END) AS INTEGER) AS hours_covered,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN date_trunc('hour', utc) END) / 24.0 AS completeness
FROM ({STORED_FACTS}) GROUP BY 1, 2, 3
"""


def missing_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Hours without readings inside each series' span, with the length of their gap."""
    return sr.missing_hours(_facts(spark, tables))


MISSING_HOURS_SQL = f"""
WITH h AS (SELECT DISTINCT locationId, parameter, date_trunc('hour', {parsed('utc')}) AS h FROM readings
           WHERE locationId IS NOT NULL AND parameter IS NOT NULL AND {parsed('utc')} IS NOT NULL),
n AS (SELECT *, lead(h) OVER (PARTITION BY locationId, parameter ORDER BY h) AS nx FROM h)
SELECT locationId, parameter, unnest(range(h + INTERVAL 1 HOUR, nx, INTERVAL 1 HOUR)) AS utc_timestamp,
       CAST((epoch(nx) - epoch(h)) / 3600 - 1 AS INTEGER) AS gap_hours
FROM n WHERE nx IS NOT NULL AND nx > h + INTERVAL 1 HOUR
"""


def gap_interpolation(spark: SparkSession, tables: str, max_gap: int = 6) -> DataFrame:
    """Straight-line fill of short gaps between measured hours."""
    return sr.gap_interpolation(_facts(spark, tables), max_gap)


GAP_INTERPOLATION_SQL = f"""
WITH h AS (SELECT * FROM ({_HOURLY_UNROUNDED}) WHERE m IS NOT NULL),
n AS (SELECT locationId, parameter, utc_timestamp AS t1, m AS v1,
             lead(utc_timestamp) OVER (PARTITION BY locationId, parameter ORDER BY utc_timestamp) AS t2,
             lead(m) OVER (PARTITION BY locationId, parameter ORDER BY utc_timestamp) AS v2 FROM h),
g AS (SELECT *, unnest(range(t1 + INTERVAL 1 HOUR, t2, INTERVAL 1 HOUR)) AS t FROM n
      WHERE t2 IS NOT NULL AND t2 > t1 + INTERVAL 1 HOUR AND (epoch(t2) - epoch(t1)) / 3600 - 1 <= 6)
SELECT locationId, parameter, t AS utc_timestamp,
       v1 + (v2 - v1) * (epoch(t) - epoch(t1)) / (epoch(t2) - epoch(t1)) AS filled_value
FROM g
"""


def diurnal_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean hourly value per station, parameter and UTC hour of day."""
    return sr.diurnal_profile(_facts(spark, tables))


DIURNAL_PROFILE_SQL = f"""
SELECT locationId, parameter, CAST(hour(utc_timestamp) AS INTEGER) AS hour_of_day, avg(m) AS mean_value,
       count(*) AS n_hours
FROM ({_HOURLY_UNROUNDED}) WHERE m IS NOT NULL GROUP BY 1, 2, 3
"""


def station_freshness(spark: SparkSession, tables: str, as_of: str | dt.date = "2024-03-24") -> DataFrame:
    """Latest reading instant per station and parameter over stored and staged data."""
    ensure_utc(spark)
    stored = fx.valid(fx.parse_stored(read_table(spark, tables, "readings")))
    staged = fx.valid(fx.flatten(read_table(spark, tables, "measurements")))
    return sr.station_freshness(stored, staged, as_of)


STATION_FRESHNESS_SQL = f"""
SELECT locationId, parameter, max(utc) AS last_seen,
       CAST(DATE '2024-03-24' - CAST(max(utc) AS DATE) AS INTEGER) AS days_stale
FROM ({STORED_FACTS} UNION ALL {STAGED_FACTS}) GROUP BY 1, 2
"""
