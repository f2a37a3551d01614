"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and each segment is described by its mean and its deviation.  These
give a lower bound on the distance of two vectors and so an upper bound on their inner product,
which is cheap to compute for a whole block at once.  Coarse segments are tried first, finer ones
for the pairs that are left, and the exact product only for the survivors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensor_warehouse.llm.tables import stored
from sensor_warehouse.sources.tables import read_table

TOP = 10
SCALE = 1024
#: Segments at each resolution.
RESOLUTIONS = (4, 16)
#: Rows of the two sides that one task holds at once, and candidates compared in one step.
QUERY_BLOCK, CANDIDATE_BLOCK, STEP = 16_384, 65_536, 2_048
#: Components of all pairs that are compared in one step.
COMPONENTS = 2 ** 26


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.transform(wide, lambda x: F.floor(x * scale)).alias("vector")))


def summaries(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that a dot product of two summaries is at
    least the dot product of their vectors."""
    if not rows.shape[1]:
        return np.zeros((len(rows), 2))
    parts = []
    for segment in np.array_split(rows.astype(np.float64), min(segments, max(1, rows.shape[1])), axis=1):
        root = np.sqrt(segment.shape[1])
        parts += [segment.mean(axis=1) * root, segment.std(axis=1) * root]
    return np.stack(parts, axis=1)


def steps(rows: int, first: int = 64):
    """Slices of ``rows`` candidates: few at first, to get a lower limit for the scores early, then up to ``STEP``."""
    at, size = 0, first
    while at < rows:
        yield slice(at, at + size)
        at, size = at + size, min(2 * size, STEP)


def pair_products(left: np.ndarray, right: np.ndarray, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products of the pairs ``left[q], right[c]``; many pairs share one matrix product."""
    if 16 * len(q) > len(left) * len(right):
        return (left @ right.T)[q, c]
    return np.einsum("ij,ij->i", left[q], right[c])


def best_of(q: np.ndarray, ids: np.ndarray, score: np.ndarray, top: int, repeated: bool):
    """The ``top`` highest scores of each query, ties to the smaller id, and their places from 0."""
    if repeated:
        order = np.lexsort((-score, ids, q))
        q, ids, score = q[order], ids[order], score[order]
        first = np.append(True, (q[1:] != q[:-1]) | (ids[1:] != ids[:-1]))[:len(q)]
        q, ids, score = q[first], ids[first], score[first]
    order = np.lexsort((ids, -score, q))
    q, ids, score = q[order], ids[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return tuple(x[place < top] for x in (q, ids, score, place))


def block_top(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, top: int = TOP):
    """Best ``top`` ids of one block for each query: query index, row id, score.

    Of rows that share an id only the best takes a place.  Queries are taken in slabs, so that
    the pairs compared at once need bounded memory, however large the block is.
    """
    width = max(1, rows.shape[1])
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width < 2 ** 53
    kind = np.float64 if exact else np.int64
    right, described = rows.astype(kind), [summaries(rows, s) for s in RESOLUTIONS]
    longest = np.sqrt(np.square(rows, dtype=np.float64).sum(axis=1).max(initial=0))
    repeated = len(np.unique(ids)) < len(ids)
    slab = min(1_024, max(1, COMPONENTS // (STEP * width)))
    found = []
    for start in range(0, len(queries), slab):
        asked, own = queries[start:start + slab], query_ids[start:start + slab, None]
        left, levels = asked.astype(kind), [(summaries(asked, s), d) for s, d in zip(RESOLUTIONS, described)]
        # Bounds are rounded, so a pair may fall short of the limit by this much.
        slack = 1e-9 * longest * np.sqrt(np.square(asked, dtype=np.float64).sum(axis=1)) + 1e-3
        limit = np.full(len(asked), -np.inf)
        best = (np.zeros(0, np.int64),) * 3
        for part in steps(len(rows)):
            likely = own != ids[None, part]
            for a, b in levels:
                likely &= a @ b[part].T >= (limit - slack)[:, None]
            q, c = np.nonzero(likely)
            score = pair_products(left, right[part], q, c).astype(np.int64)
            keep = score >= limit[q]
            new = q[keep], ids[part][c[keep]], score[keep]
            *best, place = best_of(*[np.append(x, y) for x, y in zip(best, new)], top, repeated)
            last = place == top - 1
            limit[best[0][last]] = best[2][last]
        found.append((best[0] + start, *best[1:]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def top_products(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` other vectors with the highest inner product for every query.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  Queries are the rows for which
    ``is_query`` holds, candidates are all rows with another ``vec_id`` and as many components.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``.  Of rows that share a ``vec_id`` the best score counts.  Scores must fit a long.

    Both sides are cut into blocks of bounded size and every query block meets every candidate
    block, so one task never holds more than a block of each.
    """
    whole = stored(integer_vectors(vectors).withColumn("width", F.size("vector")), "vectors")
    queries = whole.where(is_query)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    chunks = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-whole.count() // CANDIDATE_BLOCK))

    def dealt(rows: DataFrame, own: str, many: int, other: str, others: int) -> DataFrame:
        return rows.select("width", F.pmod(F.xxhash64("vec_id"), F.lit(many)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), "vec_id", "vector")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table.column("vec_id").to_numpy(), flat.reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        (query_ids, asked), (ids, rows) = matrix(left), matrix(right)
        q, found, score = block_top(asked, query_ids, rows, ids, top)
        return pa.table({"query_id": query_ids[q], "vec_id": found, "score": score})

    keys = ("width", "block", "chunk")
    found = (dealt(queries, "block", blocks, "chunk", chunks).groupBy(*keys)
             .cogroup(dealt(whole, "chunk", chunks, "block", blocks).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark, tables: str) -> DataFrame:
    """Ten best inner products for every hundredth vector of a table folder."""
    return top_products(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
