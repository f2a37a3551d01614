"""Merkle manifest of a table: one root hash for all rows, and a proof for each row.

Rows of one language form a tree, ordered by id, and the trees' roots form another one.  In sorted
rows the siblings of a node stand a fixed number of rows away: 1, 2, 4, ... for pairs.  So lag and
lead columns with these offsets, masked by the node's slot in its run, supply all siblings, and the
row of each run's first child hashes the parent.

A window holds one block of at most ``fan_out ** LEVELS`` rows and climbs all levels of it after a
single shuffle.  The blocks' roots are the rows of the next climb, a thousandth as many.  No task
ever holds a whole language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensor_warehouse.llm.tables import stored
from sensor_warehouse.operators.sizing import broadcast_if_small
from sensor_warehouse.sources.tables import read_table

#: Levels climbed in one window; with pairs a block has 1,024 rows.
LEVELS = 10
STEPS = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """Hex SHA-256 of the parts joined; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf(*fields: Column) -> Column:
    """Hash of the fields, each written as ``-`` if null, else as its number of bytes, ``:`` and the value."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``at``, the place of each row in its group from 0, and ``size``, the rows of the group.

    Rows are sorted over the whole cluster by ranges, so a group may fill many tasks.  Rows with
    equal ``order`` stand in any order.
    """
    ranged = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("_row", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("_row", 33).alias("_part")
    counts = ranged.groupBy(group, part).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                           F.sum("_n").over(whole).alias("size"))
    return (ranged.withColumn("_part", part).join(starts, [group, "_part"])
            .withColumn("at", F.col("_start") + F.col("_row") - F.col("_first"))
            .drop("_part", "_row", "_first", "_start"))


def _climb(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Climb up to ``LEVELS`` levels of each block of nodes (``tree``, ``at``, ``size``, ``hash``).

    Adds ``block``; ``steps``, the siblings left and right of the node and of its ancestors in the
    block, lowest first; and ``top``, the hash of the block's root on its first row, else null.
    """
    block = fan_out ** LEVELS
    rows = nodes.withColumn("block", F.expr(f"at div {block}")).withColumn("_0", F.col("hash"))
    window = Window.partitionBy("tree", "block").orderBy("at")
    for level in range(LEVELS):
        apart, node = fan_out ** level, F.col(f"_{level}")
        place = F.expr(f"at div {apart}")
        slot = place % fan_out
        left = [F.when(slot >= j, F.lag(node, j * apart).over(window)) for j in range(fan_out - 1, 0, -1)]
        right = [F.when(slot + j < fan_out, F.lead(node, j * apart).over(window)) for j in range(1, fan_out)]
        # Only the first row of a node carries its hash, and only a tree with several nodes goes on.
        first, goes_on = F.col("at") % apart == 0, F.col("size") > apart
        rows = rows.withColumn(f"_step{level}", F.when(first & goes_on, F.struct(
            F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))))
        rows = rows.withColumn(f"_{level + 1}", F.when(F.col("at") % (apart * fan_out) == 0, F.when(
            goes_on, digest(node, F.col(f"_step{level}.right"))).otherwise(node)))
    # The nearest row at or before a row that carries a step belongs to the row's own ancestor.
    upto = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = [F.last(f"_step{level}", ignorenulls=True).over(upto) for level in range(LEVELS)]
    return rows.select(*nodes.columns, "block", F.array_compact(F.array(*steps)).alias("steps"), F.col(f"_{LEVELS}").alias("top"))


def trees(leaves: DataFrame, fan_out: int = 2, largest: int | None = None) -> DataFrame:
    """Root and siblings of every leaf (``tree``, ``at``, ``size``, ``hash`` and more columns).

    While a tree has several nodes, every ``fan_out`` consecutive ones become the hash of their
    hashes; the last run may hold fewer, even one.  Adds ``root`` and ``steps``, the siblings left
    and right on each level from the leaf up.  ``largest`` is the largest ``size``, if known.
    """
    if largest is None:
        largest = leaves.agg(F.max("size")).first()[0] or 0
    climbed = stored(_climb(leaves, fan_out), "tree-blocks")
    block = fan_out ** LEVELS
    tops = climbed.where(F.col("top").isNotNull()).select(
        "tree", F.col("block").alias("at"), F.expr(f"(size + {block - 1}) div {block}").alias("size"), F.col("top").alias("hash"))
    if largest > block:
        tops = trees(tops, fan_out, -(-largest // block))
    else:
        tops = tops.select("*", F.col("hash").alias("root"), F.array().cast(STEPS).alias("steps"))
    above = tops.select("tree", F.col("at").alias("block"), "root", F.col("steps").alias("_above"))
    return (climbed.join(above, ["tree", "block"]).withColumn("steps", F.concat("steps", "_above"))
            .drop("block", "top", "_above"))


def folded(start: Column, steps: Column) -> Column:
    """Root that follows from a leaf's hash and its siblings."""
    return F.aggregate(steps, start, lambda node, step: digest(step["left"], node, step["right"]))


def proof(steps: Column) -> Column:
    """Hash of all siblings of a leaf, level by level and from left to right."""
    return digest(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""))


def manifest(docs: DataFrame, n_chars_found: Column | None = None) -> DataFrame:
    """Hashes that prove each document of ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``.

    Languages come by code point, null first, and documents by id.  Returns ``doc_id``, ``leaf``,
    ``subroot`` (of its language), ``root`` (of all), ``steps`` (siblings from leaf to root) and
    ``found``, the leaf with ``n_chars_found`` as its ``n_chars``, to be held against the root; by
    default the leaf itself.  Nulls, empty and repeated rows are leaves like others; other columns
    are ignored.
    """
    def hashed(n_chars: Column) -> Column:
        return leaf(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    found = F.lit(None) if n_chars_found is None else F.when(~n_chars_found.eqNullSafe(F.col("n_chars")), hashed(n_chars_found))
    leaves = stored(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit(":"), "lang"), F.lit("-")).alias("tree"),
        hashed(F.col("n_chars")).alias("hash"), found.cast("string").alias("found")), "leaves")
    documents = trees(numbered(leaves, "tree", ["doc_id", "hash"])).withColumnsRenamed({"root": "subroot", "hash": "leaf"})
    languages = documents.where(F.col("at") == 0).select(F.lit("all").alias("tree"), F.col("tree").alias("of"), F.col("subroot").alias("hash"))
    whole = trees(numbered(languages, "tree", ["of"])).select(F.col("of").alias("tree"), "root", F.col("steps").alias("_above"))
    return documents.join(broadcast_if_small(whole), "tree").select(
        "doc_id", "leaf", "subroot", "root", F.concat("steps", "_above").alias("steps"), F.coalesce("found", "leaf").alias("found"))


def tamper_check(spark: SparkSession, tables: str) -> DataFrame:
    """Manifest of all documents of a table folder, and whether it exposes a changed ``n_chars``.

    One document in seven, chosen by the hash of its id, is checked with ``n_chars`` one too high.
    """
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    proved = manifest(read_table(spark, tables, "documents"), F.when(chosen, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    return proved.select("doc_id", "leaf", "subroot", "root", proof(F.col("steps")).alias("proof_sha256"),
                         folded(F.col("found"), F.col("steps")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
