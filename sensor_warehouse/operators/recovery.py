"""Records saved from replies that are no valid JSON.

Spark itself finds those replies; only they go to Python, where each is scanned up to its damage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensor_warehouse.functions.cut_json import whole_records
from sensor_warehouse.functions.paths import staged_path
from sensor_warehouse.schemas import MEASUREMENT

SAVED = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("file_path", T.StringType()),
    T.StructField("ingest_date", T.DateType()), T.StructField("position", T.IntegerType()), *MEASUREMENT.fields])


def is_json(text: Column) -> Column:
    """Whether Spark reads the text as one JSON value; false for repeated names, which JSON allows."""
    # As the only element of an array, so that text after the value is no longer passed over.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce(F.size(F.try_variant_get(alone, "$", "array<variant>")) == 1, F.lit(False))


def typed(value: object, kind: T.DataType) -> object:
    """The value as the column's type, or None if it has another one."""
    if isinstance(kind, T.StructType):
        return {f.name: typed(value.get(f.name), f.dataType) for f in kind.fields} if isinstance(value, dict) else None
    if isinstance(kind, T.StringType):
        # Half of a surrogate pair is no character.
        return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None
    if isinstance(kind, T.BooleanType):
        return value if isinstance(value, bool) else None
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    if isinstance(kind, T.LongType):
        return value if isinstance(value, int) and -(1 << 63) <= value < 1 << 63 else None
    try:
        return float(value) if math.isfinite(value) else None
    except OverflowError:
        return None


def saved_records(responses: DataFrame) -> DataFrame:
    """Whole records of replies with status 200 whose body is no valid JSON.

    One row per record, with the reply's ``response_id``, the ``position`` in its results, and the
    file and day under which the request is staged.  Fields that are missing or of another type are
    null.  Nothing after the damage is taken, nor a record that it hits.
    """
    damaged = responses.where((F.col("status") == 200) & F.col("body").isNotNull() & ~is_json(F.col("body")))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for reply in batch.itertuples(index=False):
                rows = [(reply.response_id, reply.file_path, reply.ingest_date, position, *typed(record, MEASUREMENT).values())
                        for position, record in whole_records(reply.body) or []]
                frame = pd.DataFrame(rows, columns=SAVED.fieldNames(), dtype=object)
                yield frame

    return damaged.select("response_id", staged_path("ingest_date", "locationId", "parameter").alias("file_path"),
                          "ingest_date", "body").mapInPandas(scan, SAVED)
