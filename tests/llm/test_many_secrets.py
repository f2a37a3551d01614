"""Texts full of credentials, all made up for the test."""

import re
import time

from pyspark.sql import functions as F

from sensor_warehouse.llm import secrets


def test_many_matches_in_one_text(spark):
    text = "é password=abc123 x token: zz9 " * 40_000
    frame = spark.createDataFrame([(1, text), (2, "no"), (3, None), (4, "password=abcdef")], "doc_id long, text string")
    pattern = "(?:password|token)[:=] ?[a-z0-9]+"
    start = time.perf_counter()
    rows = {r.doc_id: r.s for r in frame.select(
        "doc_id", secrets.spans(F.col("text"), pattern, "assign", lambda m: F.length(m) > 12).alias("s")).collect()}
    assert time.perf_counter() - start < 60
    assert [(s.start, s.end) for s in rows[1]] == [m.span() for m in re.finditer(pattern, text) if len(m[0]) > 12]
    assert rows[2] == [] and not rows[3] and len(rows[4]) == 1
