"""Decoding of API reply bodies.

A reply succeeds when its status is 200 and its body is a JSON object holding
a ``results`` array.  Truncated JSON, HTML error pages, objects without
``results`` and null bodies all decode to a null array, so they are failures,
while ``results: []`` decodes to an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensor_warehouse.schemas import RESPONSE_BODY

PAGE_SIZE = 1000


def decoded_results(body: Column | str) -> Column:
    """Array of measurement structs, or null when the body is not a reply object.

    The body is decoded as the only element of an array, so text after the object makes it invalid.
    """
    b = F.col(body) if isinstance(body, str) else body
    only = F.from_json(F.concat(F.lit("["), b, F.lit("]")), T.ArrayType(RESPONSE_BODY), {"mode": "PERMISSIVE"})
    return F.when(F.size(only) == 1, only[0].getField("results"))


def reply_succeeded(status: Column | str, results: Column | str) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    r = F.col(results) if isinstance(results, str) else results
    return F.coalesce((s == 200) & r.isNotNull(), F.lit(False))


def reply_outcome(status: Column | str, results: Column | str) -> Column:
    """'ok' (records), 'empty' (a valid empty page) or 'failed'."""
    r = F.col(results) if isinstance(results, str) else results
    ok = reply_succeeded(status, r)
    return (F.when(ok & (F.size(r) > 0), F.lit("ok"))
             .when(ok, F.lit("empty"))
             .otherwise(F.lit("failed")))
