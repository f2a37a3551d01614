"""Fields of the API's records and their types, day by day.

Whether a number was written as an integer is lost once Spark has read it (1.0 becomes 1), so the
types are counted in Python.  Each batch of replies is reduced there to a few counts; no record
leaves its task.
"""

from __future__ import annotations

import itertools
import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS = "ingest_date date, path array<string>, type string, n_records bigint"
NAMES = {type(None): "null", bool: "boolean", str: "string", dict: "object", list: "array", int: "integer", float: "decimal"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _count(record: dict, above: tuple[str, ...], counts: Counter) -> None:
    for name, value in record.items():
        path = (*above, name)
        counts[path, NAMES[type(value)]] += 1
        if isinstance(value, dict):
            _count(value, path, counts)


def results_of(body: str) -> list:
    """Elements of the reply's results; none if the body is no JSON object with such an array."""
    try:
        reply = json.loads(body, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return []
    results = reply.get("results") if isinstance(reply, dict) else None
    return results if isinstance(results, list) else []


def field_types(responses: DataFrame) -> DataFrame:
    """Number of records per ``ingest_date``, ``path`` of a field, and ``type`` found there.

    ``merged_type`` fits the field on all days: its only type apart from null, decimal for integers
    and decimals, else string.  Members of objects inside arrays are no fields.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for day, bodies in batch.groupby("ingest_date")["body"]:
                counts: Counter = Counter()
                for body in bodies:
                    for record in results_of(body):
                        if isinstance(record, dict):
                            _count(record, (), counts)
                yield pd.DataFrame([(day, list(path), kind, n) for (path, kind), n in counts.items()],
                                   columns=["ingest_date", "path", "type", "n_records"])

    replies = responses.where((F.col("status") == 200) & F.col("body").isNotNull()).select("ingest_date", "body")
    counts = replies.mapInPandas(count, COUNTS).groupBy("ingest_date", "path", "type").agg(F.sum("n_records").alias("n_records"))
    # A field has at most seven types a day.
    found = F.array_remove(F.collect_set("type").over(Window.partitionBy("path")), "null")
    merged = (F.when(F.size(found) == 0, "null").when(F.size(found) == 1, found[0])
              .when(F.array_sort(found) == F.array(F.lit("decimal"), F.lit("integer")), "decimal").otherwise("string"))
    return counts.withColumn("merged_type", merged)


def merged_schema(types: dict[tuple[str, ...], str], above: tuple[str, ...] = ()) -> T.StructType:
    """Schema of records whose fields (by path) have these merged types.

    Arrays, and objects that never have a member, are kept as JSON text.
    """
    plain = {"boolean": T.BooleanType(), "integer": T.LongType(), "decimal": T.DoubleType()}
    fields = []
    for path, kind in sorted(types.items()):
        if path[:-1] == above:
            inside = merged_schema(types, path) if kind == "object" else []
            fields.append(T.StructField(path[-1], inside if len(inside) else plain.get(kind, T.StringType())))
    return T.StructType(fields)


def merged_records(responses: DataFrame, schema: T.StructType) -> DataFrame:
    """All records in one schema, with the ``ingest_date`` of their reply.

    Columns whose names differ only by case, or are taken, get a number.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # The body as the only element of an array, so that text after it makes it invalid; the records
    # as text, so that one that fits no schema spoils no other.
    whole = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<struct<results: array<string>>>", strict)
    rows = responses.where(F.col("status") == 200).select("ingest_date", F.when(F.size(whole) == 1, whole[0]["results"]).alias("r"))
    texts = rows.select("ingest_date", F.explode("r").alias("r")).where(F.col("r").startswith("{"))
    records = texts.select("ingest_date", F.from_json("r", schema, strict).alias("r")).select("ingest_date", "r.*")
    names: dict[str, str] = {}
    for name in records.columns:
        numbered = (f"{name}_{i}" for i in itertools.count(2))
        free = next(n for n in itertools.chain([name], numbered) if n.lower() not in names)
        names[free.lower()] = free
    return records.toDF(*names.values())
