"""Data-quality reports over staged records and stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensor_warehouse.operators import facts as fx
from sensor_warehouse.operators import quality as qa
from sensor_warehouse.operators import units
from sensor_warehouse.plans.sqlparts import STORED_FACTS, parsed, path_date
from sensor_warehouse.session import ensure_utc
from sensor_warehouse.sources.tables import read_table

_ALL_MEASUREMENT_COLUMNS = ("locationId, location, parameter, value, date, unit, coordinates, country, city, "
                            "isMobile, isAnalysis, entity, sensorType")


def duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per staged file: records, distinct records, distinct facts and exact repeats."""
    ensure_utc(spark)
    return qa.duplicate_report(read_table(spark, tables, "measurements"))


DUPLICATE_REPORT_SQL = f"""
WITH w AS (SELECT file_path, count(*) AS c FROM measurements GROUP BY file_path, {_ALL_MEASUREMENT_COLUMNS}),
a AS (SELECT file_path, CAST(sum(c) AS BIGINT) AS n_records, count(*) AS n_distinct_records FROM w GROUP BY 1),
f AS (SELECT file_path, count(*) AS n_distinct_facts FROM
        (SELECT DISTINCT file_path, locationId, date.utc, parameter, value FROM measurements) GROUP BY 1)
SELECT a.file_path, n_records, n_distinct_records, n_distinct_facts, n_records - n_distinct_records AS n_exact_repeats
FROM a JOIN f USING (file_path)
"""


def value_sanity(spark: SparkSession, tables: str) -> DataFrame:
    """Per series: null values, -999 sentinels and impossible negatives, with shares."""
    ensure_utc(spark)
    return qa.value_sanity(fx.valid(fx.parse_stored(read_table(spark, tables, "readings"))))


VALUE_SANITY_SQL = f"""
WITH f AS ({STORED_FACTS}),
t AS (SELECT locationId, parameter, count(*) AS total FROM f GROUP BY 1, 2),
i AS (SELECT locationId, parameter,
             CASE WHEN value IS NULL THEN 'null' WHEN value = -999 THEN 'sentinel'
                  WHEN value < 0 AND parameter <> 'temperature' THEN 'negative' END AS issue FROM f)
SELECT i.locationId, i.parameter, issue, count(*) AS n_rows, count(*) / max(t.total) AS share
FROM i JOIN t ON i.locationId = t.locationId AND i.parameter = t.parameter
WHERE issue IS NOT NULL GROUP BY 1, 2, 3
"""


def late_records(spark: SparkSession, tables: str) -> DataFrame:
    """Staged records measured on a day before their file's ingest day."""
    ensure_utc(spark)
    return qa.late_records(read_table(spark, tables, "measurements"))


LATE_RECORDS_SQL = f"""
SELECT file_path, locationId, parameter, {parsed('date.utc')} AS utc, {path_date('file_path')} AS ingest_date,
       CAST({path_date('file_path')} - CAST({parsed('date.utc')} AS DATE) AS INTEGER) AS days_late
FROM measurements
WHERE {parsed('date.utc')} IS NOT NULL AND CAST({parsed('date.utc')} AS DATE) < {path_date('file_path')}
"""


def stored_duplicate_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per station, parameter and day: rows stored more than once."""
    ensure_utc(spark)
    return qa.stored_duplicate_audit(fx.parse_stored(read_table(spark, tables, "readings")))


STORED_DUPLICATE_AUDIT_SQL = f"""
WITH r AS (SELECT locationId, {parsed('utc')} AS utc, parameter, value FROM readings WHERE {parsed('utc')} IS NOT NULL),
g AS (SELECT locationId, parameter, CAST(utc AS DATE) AS day, utc, value, count(*) AS c FROM r GROUP BY ALL)
SELECT locationId, parameter, day, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(c) - count(*) AS BIGINT) AS n_repeats
FROM g GROUP BY 1, 2, 3 HAVING sum(c) > count(*)
"""


def load_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per staged file: distinct valid facts and how many the fact table already holds."""
    ensure_utc(spark)
    return qa.load_reconciliation(read_table(spark, tables, "measurements"), read_table(spark, tables, "readings"))


LOAD_RECONCILIATION_SQL = f"""
WITH s AS (SELECT DISTINCT file_path, locationId, {parsed('date.utc')} AS utc, parameter, value FROM measurements
           WHERE locationId IS NOT NULL AND parameter IS NOT NULL AND {parsed('date.utc')} IS NOT NULL),
st AS ({STORED_FACTS}),
j AS (SELECT s.file_path, st.locationId IS NOT NULL AS stored FROM s LEFT JOIN st
        ON st.locationId = s.locationId AND st.utc = s.utc AND st.parameter = s.parameter
       AND st.value IS NOT DISTINCT FROM s.value),
c AS (SELECT file_path, count(*) AS n_staged, count(*) FILTER (WHERE stored) AS n_stored FROM j GROUP BY 1),
f AS (SELECT DISTINCT file_path FROM measurements)
SELECT f.file_path, {path_date('f.file_path')} AS ingest_date, coalesce(n_staged, 0) AS n_staged,
       coalesce(n_stored, 0) AS n_stored, coalesce(n_staged, 0) - coalesce(n_stored, 0) AS n_missing
FROM f LEFT JOIN c ON f.file_path = c.file_path
"""


def unit_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Parameters reported in more than one unit, with records and stations per unit."""
    ensure_utc(spark)
    return qa.unit_conflicts(read_table(spark, tables, "measurements"))


UNIT_CONFLICTS_SQL = """
WITH pu AS (SELECT parameter, unit, count(*) AS n_records, count(DISTINCT locationId) AS n_stations
            FROM measurements WHERE parameter IS NOT NULL AND unit IS NOT NULL GROUP BY 1, 2)
SELECT * FROM pu WHERE parameter IN (SELECT parameter FROM pu GROUP BY 1 HAVING count(*) >= 2)
"""


def normalized_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Valid staged facts with each value converted to its parameter's canonical unit."""
    ensure_utc(spark)
    return units.normalized_readings(read_table(spark, tables, "measurements"))


NORMALIZED_READINGS_SQL = f"""
WITH c(p, u, canonical_unit, scale, "offset") AS (VALUES
  {", ".join(f"('{p}', '{u}', '{c}', {sc!r}, {off!r})" for p, u, c, sc, off in units.CONVERSIONS)}),
r AS (SELECT locationId, {parsed('date.utc')} AS utc, parameter, value, unit FROM measurements
      WHERE locationId IS NOT NULL AND parameter IS NOT NULL AND {parsed('date.utc')} IS NOT NULL)
SELECT r.locationId, r.utc, r.parameter,
       CASE WHEN c.scale IS NOT NULL AND r.value IS NOT NULL AND r.value <> -999
            THEN r.value * c.scale + c."offset" ELSE r.value END AS value,
       r.unit AS reported_unit, c.canonical_unit, c.scale IS NOT NULL AS converted
FROM r LEFT JOIN c ON lower(r.parameter) = c.p AND r.unit = c.u
"""
