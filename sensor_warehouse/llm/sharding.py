"""Deal documents into shards of nearly equal bytes while equal texts stay together.

Groups of equal texts are indivisible.  They are packed best-fit decreasing: the largest first, each
into the shard with the least room that still holds it.  The plan runs over the histogram of group
sizes, which has a bounded number of entries, and groups then take the places planned for their
size.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.llm.tables import stored, with_rank
from sensor_warehouse.sources.tables import read_table

SHARDS = 24
ROW_BYTES = 8
#: Leading binary digits that a size keeps in the histogram; at most 2 ** 16 + 47 * 2 ** 15 sizes result.
DIGITS = 16


def size_class(size: Column) -> Column:
    """``size`` rounded down to its leading digits; sizes below 2 ** DIGITS stay exact."""
    drop = F.greatest(F.length(F.bin(size)) - DIGITS, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", size, drop), drop)


def plan_shards(counts: dict[int, int], shards: int | None = None, capacity: int | None = None) -> np.ndarray:
    """Best-fit decreasing over counts per size.

    With ``shards``, that many of equal capacity are filled; what is larger gets a shard to itself,
    and what else fits nowhere goes where most room is left.  With ``capacity``, shards are opened as needed, as few as the method finds.
    Returns runs, one per row: size, first rank, shard.
    """
    if shards:
        total, others = sum(size * n for size, n in counts.items()), shards
        largest = (size for size in sorted(counts, reverse=True) for _ in range(min(counts[size], shards)))
        # What is larger than an equal share gets a shard to itself; the others share the rest.
        while others > 1 and (size := next(largest, 0)) * others > total:
            total, others = total - size, others - 1
        capacity = -(-total // others)
    room = [(capacity, i) for i in range(shards or 0)]  # kept sorted: a search finds the tightest shard
    opened, runs = shards or 0, []
    for size in sorted(counts, reverse=True):
        left, rank = counts[size], 0
        while left:
            i = bisect_left(room, (size,))
            if i < len(room):
                free, shard = room.pop(i)
                taken = min(left, free // size) if size else left
            elif shards:
                free, shard = room.pop()
                taken = 1
            else:
                free, shard, opened = max(capacity, size), opened, opened + 1
                taken = min(left, free // size) if size else left
            runs.append((size, rank, shard))
            insort(room, (free - taken * size, shard))
            rank, left = rank + taken, left - taken
    return np.array(runs, np.int64).reshape(-1, 3)


def sharded(docs: DataFrame, shards: int | None = SHARDS, capacity: int | None = None) -> DataFrame:
    """Shard of every document of ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and 8 for the row), ``text_crc32``, ``shard`` and
    ``slot``, the document's place in its shard.  Null and empty texts form one group.  A group
    larger than an equal share stays whole in a shard of its own; the other shards share the rest.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text)).alias("_text")), "sizes")
    groups = stored(sized.groupBy(F.col("_text").alias("_group")).agg(F.sum("size").alias("_bytes"))
                    .select("_group", size_class(F.col("_bytes")).alias("_class")), "groups")
    counts = {r["_class"]: r["count"] for r in groups.groupBy("_class").count().collect()}
    runs = docs.sparkSession.sparkContext.broadcast(plan_shards(counts, shards, capacity))

    def place(batches):
        plan = runs.value
        plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
        sizes = np.unique(plan[:, 0])
        keys = np.searchsorted(sizes, plan[:, 0]) << 40 | plan[:, 1]
        for batch in batches:
            of = np.searchsorted(sizes, batch.column("_class").to_numpy()) << 40 | batch.column("_rank").to_numpy()
            shard = plan[np.searchsorted(keys, of, "right") - 1, 2]
            yield pa.RecordBatch.from_arrays([batch.column("_group"), pa.array(shard.astype(np.int32))], ["_group", "shard"])

    placed = with_rank(groups, "_class", "_group", "_rank").mapInArrow(place, "_group binary, shard int")
    return with_rank(sized.join(placed, F.col("_text") == F.col("_group")).drop("_text", "_group"), "shard", "doc_id", "slot")


def shards(spark, tables: str) -> DataFrame:
    """All documents of a table folder in 24 shards of nearly equal bytes."""
    return sharded(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
