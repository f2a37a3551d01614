"""Input tables stored as parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensor_warehouse.session import ensure_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``{folder}/{name}.parquet``)."""
    ensure_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
