"""Size-checked broadcasts, and tasks of bounded size.

A side is broadcast only after it has been materialised and measured: small
lookup tables (catalog pairs, dimensions, per-series statistics) then sit in
every task's memory, and a side that grows past the bound is joined with a
shuffle join instead of exhausting executor memory.  Materialising through
``checkpoint`` computes the side once for both the check and the join, and
keeps its lineage short.

Jobs that keep the rows of a task in memory deal them to as many tasks as the input's size asks for.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensor_warehouse.sources import fs

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20
#: Bytes of packed columnar files for one task.  A reading takes about 6 there and some hundred in memory.
TASK_BYTES = 4 << 20
MAX_TASKS = 20_000
ADVISORY_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def _width(dtype: T.DataType) -> int:
    if isinstance(dtype, T.StructType):
        return sum(_width(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return 16 + 4 * _width(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return 16 + 4 * (_width(dtype.keyType) + _width(dtype.valueType))
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return 48
    if isinstance(dtype, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(dtype, (T.IntegerType, T.DateType, T.FloatType, T.ShortType)):
        return 4
    return 8


def estimated_row_bytes(schema: T.StructType) -> int:
    """Rough in-memory width of a row; text counts 48 bytes, arrays four elements."""
    return 16 + _width(schema)


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
             max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` (already materialised) is within the broadcast bounds."""
    limit = min(max_rows, max(1, max_bytes // estimated_row_bytes(df.schema)))
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast`` the materialised ``df`` when it is provably small, else return it for a shuffle join."""
    fixed = df.checkpoint(eager=True)
    limit = min(max_rows, max(1, max_bytes // estimated_row_bytes(df.schema)))
    n = fixed.limit(limit + 1).count()
    return F.broadcast(fixed) if n <= limit else fixed


def tasks_for(df: DataFrame, task_bytes: int = TASK_BYTES) -> int:
    """Number of tasks among which to deal the rows of ``df``, by the size of the files it reads.

    A task's share stays the same however large the input grows, up to ``MAX_TASKS`` tasks.
    Rows that come from no file go to as many tasks as the session sets for a shuffle.
    """
    spark = df.sparkSession
    files = df.inputFiles()
    if not files:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    needed = -(-fs.total_bytes(spark, files) // task_bytes)
    return min(MAX_TASKS, max(spark.sparkContext.defaultParallelism, needed))


@contextmanager
def shares_of(spark: SparkSession, size: str) -> Iterator[None]:
    """Inside it, a rebalanced write gives each task about ``size`` of packed rows, whatever the session sets."""
    before = spark.conf.get(ADVISORY_BYTES, None)
    spark.conf.set(ADVISORY_BYTES, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(ADVISORY_BYTES)
        else:
            spark.conf.set(ADVISORY_BYTES, before)
