"""Catalog jobs: pairs to process, catalog slips, requests, staging coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_warehouse.operators import catalog as cat
from sensor_warehouse.plans.sqlparts import (
    CATALOG_PAIRS, KNOWN_PARAMETERS_SQL, VALID_PAIRS, days, path_date, path_parameter, path_station,
)
from sensor_warehouse.session import ensure_utc, scratch_folder
from sensor_warehouse.sources.tables import read_table

API_BASE = "https://api.airdata.invalid/v2/measurements"


def catalog_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct station/parameter pairs of the catalog with a validity flag."""
    ensure_utc(spark)
    return cat.catalog_pairs(read_table(spark, tables, "stations"))


CATALOG_PAIRS_SQL = f"SELECT locationId, parameter, coalesce(parameter IN {KNOWN_PARAMETERS_SQL}, false) AS valid FROM ({CATALOG_PAIRS})"


def catalog_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated names, unknown or fused names and empty lists in the catalog."""
    ensure_utc(spark)
    return cat.catalog_audit(read_table(spark, tables, "stations"))


CATALOG_AUDIT_SQL = f"""
WITH listed AS (
  SELECT locationId, parameter, CAST(count(*) AS INTEGER) AS n_listed
  FROM (SELECT locationId, unnest(parameters) AS parameter FROM stations) GROUP BY 1, 2)
SELECT locationId, parameter, 'repeated' AS issue, n_listed FROM listed WHERE n_listed > 1
UNION ALL
SELECT locationId, parameter, 'unknown', n_listed FROM listed
WHERE NOT coalesce(parameter IN {KNOWN_PARAMETERS_SQL}, false)
UNION ALL
SELECT locationId, NULL, 'empty_list', 0 FROM stations WHERE len(parameters) = 0
"""


def catalog_refresh(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Rebuild the catalog from the API's sensor listing; returns what changes.

    The new catalog, one row per station with its parameter list, replaces ``folder``.  Without any
    listing it is the old one.
    """
    old = cat.all_pairs(read_table(spark, tables, "stations"))
    new = cat.listed_pairs(read_table(spark, tables, "sensors"))
    new = old if new is None else new
    (new.groupBy("locationId").agg(F.sort_array(F.collect_set("parameter")).alias("parameters"))
     .write.mode("overwrite").parquet(folder or scratch_folder(spark, "catalog")))
    return cat.catalog_changes(old, new)


CATALOG_REFRESH_SQL = f"""
WITH o AS ({CATALOG_PAIRS}),
n AS (SELECT DISTINCT locationId, parameter FROM sensors
      WHERE listed_on = (SELECT max(listed_on) FROM sensors) AND parameter IN {KNOWN_PARAMETERS_SQL})
SELECT *, 'kept' AS change FROM (SELECT * FROM o INTERSECT SELECT * FROM n)
UNION ALL SELECT *, 'removed' FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
UNION ALL SELECT *, 'added' FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
"""


def catalog_semi_join(spark: SparkSession, tables: str) -> DataFrame:
    """Staged records whose file path names a catalogued pair."""
    ensure_utc(spark)
    m = read_table(spark, tables, "measurements")
    return cat.restrict_to_catalog(m, cat.all_pairs(read_table(spark, tables, "stations")))


CATALOG_SEMI_JOIN_SQL = f"""
SELECT m.* FROM measurements m
WHERE EXISTS (SELECT 1 FROM ({CATALOG_PAIRS}) p
              WHERE p.locationId = {path_station('m.file_path')} AND p.parameter = {path_parameter('m.file_path')})
"""


def staged_day_filter(spark: SparkSession, tables: str, start: str | dt.date = "2024-03-10",
                      end: str | dt.date = "2024-03-16") -> DataFrame:
    """Staged records of an ingest-day range with the request key from the path."""
    ensure_utc(spark)
    sel = cat.staged_days(read_table(spark, tables, "measurements"), start, end)
    return sel.select("file_path", "ingest_date", "req_location_id", "req_parameter", "locationId",
                      "parameter", "value", F.col("date.utc").alias("utc_text"))


STAGED_DAY_FILTER_SQL = f"""
SELECT file_path, {path_date('file_path')} AS ingest_date, {path_station('file_path')} AS req_location_id,
       {path_parameter('file_path')} AS req_parameter, locationId, parameter, value, date.utc AS utc_text
FROM measurements
WHERE {path_date('file_path')} BETWEEN DATE '2024-03-10' AND DATE '2024-03-16'
"""


def request_table(spark: SparkSession, tables: str, start: str | dt.date = "2024-03-20",
                  end: str | dt.date = "2024-03-31", base: str = API_BASE, limit: int = 1000) -> DataFrame:
    """Every valid catalog pair for every day of the window, with its API address."""
    ensure_utc(spark)
    return cat.request_table(cat.valid_pairs(read_table(spark, tables, "stations")), start, end, base, limit)


REQUEST_TABLE_SQL = f"""
SELECT locationId, parameter, ingest_date, ingest_date + 1 AS date_to,
       '{API_BASE}?location_id=' || locationId || '&parameter=' || parameter
       || '&date_from=' || strftime(ingest_date, '%Y-%m-%d') || '&date_to=' || strftime(ingest_date + 1, '%Y-%m-%d')
       || '&limit=1000' AS url
FROM ({VALID_PAIRS}), ({days('2024-03-20', '2024-03-31')})
"""


def uncatalogued_files(spark: SparkSession, tables: str) -> DataFrame:
    """Staged files whose path pair the catalog does not list."""
    ensure_utc(spark)
    return cat.uncatalogued_files(read_table(spark, tables, "measurements"),
                                  cat.all_pairs(read_table(spark, tables, "stations")))


UNCATALOGUED_FILES_SQL = f"""
SELECT file_path, {path_station('file_path')} AS locationId, {path_parameter('file_path')} AS parameter,
       {path_date('file_path')} AS ingest_date, count(*) AS n_records
FROM measurements m
WHERE NOT EXISTS (SELECT 1 FROM ({CATALOG_PAIRS}) p
                  WHERE p.locationId = {path_station('m.file_path')} AND p.parameter = {path_parameter('m.file_path')})
GROUP BY file_path
"""


def staging_coverage(spark: SparkSession, tables: str, start: str | dt.date = "2024-03-01",
                     end: str | dt.date = "2024-03-24") -> DataFrame:
    """Per ingest day: expected valid pairs, pairs with a staged file, extra files."""
    ensure_utc(spark)
    return cat.staging_coverage(read_table(spark, tables, "measurements"),
                                read_table(spark, tables, "stations"), start, end)


STAGING_COVERAGE_SQL = f"""
WITH pairs AS ({VALID_PAIRS}),
files AS (SELECT DISTINCT file_path, {path_date('file_path')} AS d, {path_station('file_path')} AS s,
                 {path_parameter('file_path')} AS p FROM measurements),
dd AS ({days('2024-03-01', '2024-03-24')})
SELECT dd.ingest_date,
       (SELECT count(*) FROM pairs) AS n_expected,
       (SELECT count(*) FROM pairs pr WHERE EXISTS (
            SELECT 1 FROM measurements m
            WHERE m.file_path = strftime(dd.ingest_date, '%Y/%m/%d') || '/' || pr.locationId || '/' || pr.parameter || '.json'))
         AS n_present,
       (SELECT count(*) FROM files f WHERE f.d = dd.ingest_date AND NOT EXISTS (
            SELECT 1 FROM pairs pr WHERE pr.locationId = f.s AND pr.parameter = f.p)) AS n_extra
FROM dd
"""

