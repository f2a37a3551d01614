"""Stored intermediate tables and distributed row numbers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensor_warehouse.session import scratch_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared scratch folder and return the table read back.

    Cuts the lineage: an executor lost later costs a re-read, not a recomputation.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_rank(df: DataFrame, key: str, order: str, rank: str, pieces: int = 256) -> DataFrame:
    """Add ``rank``, a gapless number from 0 for the rows of each ``key``, in a repeatable order.

    Rows of one key are numbered in ``pieces`` slices chosen by the hash of ``order`` and the
    slices are then put one after another, so a key that holds most rows is never in one task.
    ``order`` must tell the rows of a key apart for reruns to agree.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(order), F.lit(pieces)))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(key, "_slice").agg(F.count("*").alias("_n"))
              .select(F.col(key).alias("_key"), F.col("_slice").alias("_of"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(key, "_slice").orderBy(order)
    return (sliced.withColumn("_row", F.row_number().over(within) - 1)
            .join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_slice") == F.col("_of")))
            .withColumn(rank, F.col("_start") + F.col("_row"))
            .drop("_slice", "_row", "_key", "_of", "_start"))
