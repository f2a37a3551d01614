"""The fact table stored by day and station, for jobs per station and for short lookups.

Days are partitions, stations are dealt over buckets, and each file is sorted by station,
parameter and time.  Spark knows the buckets from the catalog, so aggregates and joins per station
leave the rows where they are.  A lookup of an hour reads one day, and one of a station reads one
bucket and, in it, the strips of rows whose range of stations fits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_warehouse.functions.timeparse import utc_day
from sensor_warehouse.schemas import FACT_COLUMNS


def write_buckets(facts: DataFrame, name: str, folder: str, buckets: int = 8) -> DataFrame:
    """Store each of the valid ``facts`` once as the table ``name`` and return it; what it held is replaced.

    Each call writes a new version below ``folder`` and then points the view ``name`` to it, so
    readers always see one whole version.  Earlier versions stay until they are dropped.  Choose
    ``buckets`` so that a day's share of one is near the block size of the file system.
    """
    spark = facts.sparkSession
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    rows = facts.select(*FACT_COLUMNS, utc_day("utc").alias("utc_date"))
    # A task holds one bucket of one day, so a station with many rows is written by many tasks.
    # Repeated facts meet there too, so the rows move only once.
    dealt = (rows.withColumn("_bucket", F.pmod(F.hash("locationId"), F.lit(buckets)))
             .repartition("utc_date", "_bucket").distinct().drop("_bucket"))
    (dealt.write.format("orc").partitionBy("utc_date").bucketBy(buckets, "locationId").sortBy("locationId", "parameter", "utc")
     .option("path", f"{folder}/{version}").saveAsTable(version))
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM `{version}`")
    return spark.table(name)


def station_hours(table: DataFrame) -> DataFrame:
    """Hourly means of stored distinct facts, without moving them: one task per bucket of stations."""
    return table.groupBy("locationId", F.date_trunc("hour", "utc").alias("utc_timestamp"), "parameter").agg(
        F.avg("value").alias("mean"), F.count("*").alias("n_readings"))


def lookup(spark: SparkSession, name: str, station: int | None = None, hour: str | None = None) -> DataFrame:
    """Facts of one station, of the UTC hour that starts at ``hour``, or of both."""
    rows = spark.table(name)
    if station is not None:
        rows = rows.where(F.col("locationId") == station)
    if hour is not None:
        start = F.lit(hour).cast("timestamp")
        rows = rows.where((F.col("utc_date") == F.lit(hour[:10]).cast("date")) & (F.col("utc") >= start)
                          & (F.col("utc") < start + F.expr("INTERVAL 1 HOUR")))
    return rows
