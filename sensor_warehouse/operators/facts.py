"""Fact rows: flattening staged records, validating, deduplicating.

A fact is ``(locationId, utc, parameter, value)``.  It is *valid* when the
station and parameter are present and the time text parses as an instant.
Stored and staged data both contain exact repeats (retried loads, repeated
records in a file), so most reports work on *distinct* valid facts; equality
is on the parsed instant, so one instant written with two offsets is one fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.functions.timeparse import parse_instant, utc_hour
from sensor_warehouse.schemas import FACT_COLUMNS


def parse_stored(readings: DataFrame) -> DataFrame:
    """Stored fact rows with ``utc`` text parsed to a timestamp (null if bad)."""
    return readings.select(
        F.col("locationId").cast("bigint").alias("locationId"),
        parse_instant("utc").alias("utc"),
        F.col("parameter"),
        F.col("value").cast("double").alias("value"),
    )


def flatten(measurements: DataFrame) -> DataFrame:
    """Staged records -> the four fact columns; ``utc`` parsed from ``date.utc``."""
    return measurements.select(
        F.col("locationId"),
        parse_instant(F.col("date.utc")).alias("utc"),
        F.col("parameter"),
        F.col("value"),
    )


def is_valid_fact(prefix: str = "") -> Column:
    return (F.col(f"{prefix}locationId").isNotNull() & F.col(f"{prefix}parameter").isNotNull()
            & F.col(f"{prefix}utc").isNotNull())


def valid(facts: DataFrame) -> DataFrame:
    return facts.where(is_valid_fact())


def distinct_facts(facts: DataFrame) -> DataFrame:
    """One row per distinct fact; nulls compare equal."""
    return facts.select(*FACT_COLUMNS).distinct()


def valid_stored_facts(readings: DataFrame) -> DataFrame:
    """Distinct valid facts of the stored table."""
    return distinct_facts(valid(parse_stored(readings)))


def valid_staged_facts(measurements: DataFrame) -> DataFrame:
    """Distinct valid facts of staged records."""
    return distinct_facts(valid(flatten(measurements)))


def hour_bucket(readings: DataFrame) -> DataFrame:
    """Every stored row with a parseable instant, plus the start of its UTC hour."""
    parsed = parse_stored(readings).where(F.col("utc").isNotNull())
    return parsed.select("locationId", "utc", utc_hour("utc").alias("utc_timestamp"), "parameter", "value")


def union_batches(readings: DataFrame, measurements: DataFrame) -> DataFrame:
    """Stored rows followed by flattened staged rows, by column name, unfiltered."""
    stored = parse_stored(readings).select(F.lit("readings").alias("source"), *FACT_COLUMNS)
    staged = flatten(measurements).select(F.lit("staged").alias("source"), *FACT_COLUMNS)
    return stored.unionByName(staged)


def dedup_records(measurements: DataFrame) -> DataFrame:
    """Distinct projections ``(locationId, utc_text, parameter, value)`` of staged records.

    Time text is compared as written, so this is the per-batch deduplication
    a loader applies before parsing; records differing only in dropped fields
    (local time, unit, sensor type, ...) collapse to one.
    """
    return measurements.select(
        "locationId", F.col("date.utc").alias("utc_text"), "parameter", "value").distinct()


def reject_reason(locationId: Column, parameter: Column, date: Column) -> Column:
    """First reason a staged record cannot become a fact, or null when it can."""
    utc_text = date.getField("utc")
    return (F.when(locationId.isNull() | parameter.isNull(), F.lit("null_key"))
             .when(date.isNull(), F.lit("null_date"))
             .when(parse_instant(utc_text).isNull(), F.lit("bad_time")))


def split_rejects(measurements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged records into (valid records, rejected rows with a reason).

    Valid records keep every column unchanged; rejected rows carry the file
    path, the reason, the keys and the time text as given.
    """
    reason = reject_reason(F.col("locationId"), F.col("parameter"), F.col("date"))
    tagged = measurements.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        "file_path", F.col("_reason").alias("reason"), "locationId", "parameter",
        F.col("date.utc").alias("utc_text"))
    return good, bad
