"""Mix sources to target weights by weighted fair queueing.

Every source offers its documents in a shuffled order, up to a number of times.  A document's
virtual finish time is the words its source has offered up to its end, divided by the source's
target.  Taking documents by finish time until the budget is spent serves all sources at the rates
of their targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensor_warehouse.llm.tables import stored
from sensor_warehouse.sources.tables import read_table

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
REPEATS = 2
#: Bins per look at the finish times, and looks; each look divides the bin that holds the cut.
BINS, LOOKS = 1024, 3
_SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    inner = F.btrim(text, F.lit(_SPACES))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   repeats: int = REPEATS) -> DataFrame:
    """Target of each source from ``source`` and ``source_size``.

    Sources by code point, null last, get the weights in turn.  A source is never asked for more
    than ``repeats`` times its size; what it can't give is shared by weight among the others.  That
    is one common level: each target is the lesser of its limit and the level times its weight.
    There is one row per source, so the windows over all sources stay small.
    """
    everything = Window.partitionBy()
    by_need = Window.orderBy("_need", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1)
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = by_need.rowsBetween(Window.unboundedPreceding, -1)
    levels = (sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * float(repeats))
              .withColumn("_need", F.col("_limit") / F.col("_weight"))
              .withColumn("_level", (F.sum("source_size").over(everything) * budget - F.coalesce(
                  F.sum("_limit").over(full), F.lit(0.0))) / F.sum("_weight").over(rest)))
    level = F.max(F.when(F.col("_level") <= F.col("_need"), F.col("_level"))).over(everything)
    return levels.withColumn("target", F.least("_limit", F.coalesce(level * F.col("_weight"), "_limit"))).select(
        "source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                repeats: int = REPEATS, seed: int = 7) -> DataFrame:
    """How often to take each document of ``doc_id``, ``source`` and ``text``.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target`` and ``copies`` (0 to
    ``repeats``).  ``budget`` is the share of all words to take.  A null source is a source; a
    null or empty text has size 0 and costs nothing.  The order depends on ``seed`` and ``doc_id``
    alone, so reruns agree; repeated rows stand next to each other in it.
    """
    shuffled = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), shuffled.alias("_at"))
                   .withColumn("_slice", F.shiftright("_at", 54)), "sizes")
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, budget, repeats)
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
              .join(targets.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name")))
              .select(F.col("source").alias("_source"), F.col("_slice").alias("_of"), "_before", "source_size", "target"))
    within = Window.partitionBy("source", "_slice").orderBy("_at", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offered = stored(
        sized.withColumn("_sofar", F.sum("size").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_of")))
        .withColumn("_finish", F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda turn: F.when(
            F.col("target") > 0, (turn * F.col("source_size") + F.col("_before") + F.col("_sofar")) / F.col("target"))))
        .select("doc_id", "size", "source_size", "target", "_finish"), "offers")
    cut = _finish_of_budget(offered, budget)
    taken = F.size(F.filter("_finish", lambda at: at < cut)).cast("long")
    return offered.withColumn("copies", taken).drop("_finish")


def _finish_of_budget(offered: DataFrame, budget: float) -> float:
    """Latest finish time up to which the offers stay within the budget."""
    offers = offered.select("size", F.explode("_finish").alias("at"))
    left = budget * (offered.agg(F.sum("size")).first()[0] or 0)
    low, width = 0.0, 2.0
    for _ in range(LOOKS):
        width /= BINS
        place = F.floor((F.col("at") - low) / width)
        sums = dict(offers.where((F.col("at") >= low) & (place < BINS)).groupBy(place.alias("bin")).agg(
            F.sum("size")).collect())  # at most BINS rows
        spent, i = 0, 0
        while i < BINS and spent + sums.get(i, 0) <= left:
            spent += sums.get(i, 0)
            i += 1
        low, left = low + i * width, left - spent
        if i == BINS:
            break
    return low


def take_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    taken = mixed.where("copies > 0").select("doc_id", F.col("copies").cast("int")).alias("taken")
    joined = docs.alias("docs").join(taken, F.col("docs.doc_id").eqNullSafe(F.col("taken.doc_id")))
    # Whole rows are repeated, so no column of theirs can meet one of the mix.
    return joined.select(F.explode(F.array_repeat(F.struct("docs.*"), F.col("taken.copies"))).alias("row")).select("row.*")


def mixture(spark, tables: str) -> DataFrame:
    """Words that the mix takes of every document of a table folder."""
    return mix_sources(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
