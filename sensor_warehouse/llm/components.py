"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (columns ``a`` and ``b``, both long).

    Every round points each node at the smallest neighbour known to it, first for its larger
    neighbours and then for itself and its smaller ones, which shortens any path quickly.  Rounds
    are stored, so no plan grows with their number.  Returns ``node`` and ``component``; nodes
    without a link to another node do not appear.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    known = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(
            F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        large = large.union(least.where("node <> low").select("node", "low")).distinct()
        lower = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = large.join(lower, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.where("a <> b").union(lower).distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == known:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        known = seen
