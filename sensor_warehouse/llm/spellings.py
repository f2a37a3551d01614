"""Spelling variants: words one letter apart, found by pivotal letter pairs.

All letter pairs (bigrams) are ranked from rare to common.  One edit destroys at most two
neighbouring pairs, so of a word's three rarest pairs two that don't overlap can be chosen, its
pivots, of which one must survive in every near word.  Of two near words, the one whose prefix
(its pairs up to the third rarest) ends earlier in the ranking has a surviving pivot in the prefix
of the other.  The join of pivots with prefixes therefore finds every near pair.  The edit lies on
one side of the surviving pair, so the other side is equal and fixes the pair's place; it is the
join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_warehouse.llm.tables import stored
from sensor_warehouse.sources.tables import read_table

#: One in so many runs of letters loses a letter.
SLIPS = 199
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lowered(word: Column) -> Column:
    """The word with A-Z in lower case; other letters stay as written."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
        F.translate(word, CAPITALS, CAPITALS.lower()))


def word_counts(docs: DataFrame, slips: int = SLIPS, shortest: int = 6, fewest: int = 5) -> DataFrame:
    """Words of all texts of at least ``shortest`` letters and ``fewest`` occurrences ``n``.

    To measure how well slips are found, one in ``slips`` runs of letters loses one.  The hash of
    document and run alone decides which; 0 leaves all as written.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\u00c0-\u00ff]{{{shortest},}}"), F.lit(0))
    words = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.explode(runs).alias("run"))
    words = words.select("doc", lowered(F.col("run")).alias("word"))
    if slips:
        hashed = words.withColumn("hash", F.crc32(F.concat_ws(":", "doc", "word")))
        gap = (F.col("hash") % F.length("word")).cast("int")
        rest = F.concat(F.substring("word", F.lit(1), gap), F.substring("word", gap + 2, F.length("word")))
        words = hashed.select(F.when(F.col("hash") % slips == 0, rest).otherwise(F.col("word")).alias("word"))
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= fewest)


def pivots(prefix: Column) -> Column:
    """The two pairs of letters in ``prefix`` that don't overlap and are rarest together.

    ``prefix`` holds structs of ``freq``, ``pair`` and ``place``.  Goes through them by place; each
    pair is joined with the rarest one that ends before it, and the best two so far are kept.
    """
    pair = "struct<freq: bigint, pair: string, place: int>"
    two = f"struct<freq: bigint, first: {pair}, second: {pair}>"
    start = F.struct(*[F.lit(None).cast(t).alias(c) for c, t in [("before", pair), ("last", pair), ("best", two)]])

    def add(done: Column, new: Column) -> Column:
        before = F.least(done["before"], done["last"])
        partner = F.when(done["last"]["place"] < new["place"] - 1, before).otherwise(done["before"])
        both = F.when(partner.isNotNull(), F.struct(
            (partner["freq"] + new["freq"]).alias("freq"), partner.alias("first"), new.alias("second")))
        return F.struct(before.alias("before"), new.alias("last"), F.least(done["best"], both).alias("best"))

    by_place = F.array_sort(prefix, lambda a, b: a["place"] - b["place"])
    return F.aggregate(by_place, start, add, lambda done: F.array(done["best"]["first"], done["best"]["second"]))


def indexed(words: DataFrame) -> DataFrame:
    """Words (``word``, ``n``) with their ``prefix`` of rarest pairs and the ``end`` of it in the ranking."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    pairs = words.select("word", "n", F.explode(places).alias("place")).withColumn(
        "pair", F.substring("word", F.col("place"), F.lit(2)))
    # 90 letters make at most 8,100 pairs, so this side is always small.
    freq = F.broadcast(pairs.groupBy("pair").agg(F.count("*").alias("freq")))
    ranked = pairs.join(freq, "pair").groupBy("word", "n").agg(
        F.array_sort(F.collect_list(F.struct("freq", "pair", "place"))).alias("pairs"))
    end = F.struct(*[F.col("pairs")[2][c].alias(c) for c in ("freq", "pair")])
    # Every place of the last pair belongs to the prefix.
    return ranked.withColumn("end", end).select("word", "n", "end", F.filter(
        "pairs", lambda p: F.struct(p["freq"].alias("freq"), p["pair"].alias("pair")) <= F.col("end")).alias("prefix"))


def sides(word: Column, place: Column) -> Column:
    """The word up to the end of its pair at ``place``, and from the pair on, told apart by a first sign."""
    return F.array(F.concat(F.lit("<"), F.substring(word, F.lit(1), place + 1)),
                   F.concat(F.lit(">"), F.substring(word, place, F.length(word))))


def near_words(words: DataFrame) -> DataFrame:
    """Every two words (``word``, ``n``; three letters or more) one letter apart, in both orders.

    Returns ``word``, ``near`` and ``near_n``.
    """
    index = stored(indexed(words), "letter-pairs")
    probes = index.select("word", "n", "end", F.explode(pivots(F.col("prefix"))).alias("at"))
    prefixes = index.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("end").alias("near_end"),
                            F.explode("prefix").alias("at"))
    found = (probes.select("word", "n", "end", F.explode(sides(F.col("word"), F.col("at.place"))).alias("side"))
             .join(prefixes.select("near", "near_n", "near_end", F.explode(sides(F.col("near"), F.col("at.place"))).alias("side")), "side"))
    near = found.where((F.abs(F.length("word") - F.length("near")) <= 1) & (F.col("end") <= F.col("near_end"))
                       & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return near.select(F.explode(both).alias("x")).select("x.*").distinct()


def roots(links: DataFrame) -> DataFrame:
    """Last word reached from each ``word`` by following ``form``, as ``root``.

    Each round doubles the steps taken.  A form is several times as frequent as its word, so chains
    are short and the rounds few, whatever the number of words.
    """
    reached = stored(links.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = stored(reached.join(ahead, "root", "left"), "word-roots")
        reached = jumped.select("word", F.coalesce("next", "root").alias("root"))
        if jumped.where(F.col("next").isNotNull()).isEmpty():
            return reached


def grouped_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The likely right form of each word (``word``, ``n``) and the root that its forms lead to.

    The form is the most frequent word one letter apart (of equal ones the first by code points) if
    it is at least ``ratio`` times as frequent; else null.  Returns ``word``, ``form``, ``root``,
    ``n``, ``n_near`` and ``form_n``.  A word without a form is its own root.
    """
    words = stored(words, "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.word")).alias("form"),
        F.when(frequent, -F.col("best.n")).alias("form_n")), "word-forms")
    root = roots(formed.where(F.col("form").isNotNull()))
    return formed.join(root, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the words of all documents of a table folder.

    Null and empty texts hold no words; repeated rows count once each; other columns are ignored.
    """
    return grouped_spellings(word_counts(read_table(spark, tables, "documents")))
