"""Secrets in text: known patterns, and strings that pass for random.

Any long string of letters and digits is held against the alphabet of its likely encoding.  Three
tests ask whether it could be random: chi-squared for even use of the alphabet, the number of runs
above and below the middle, and the correlation of neighbours.  Strings for which randomness is
ruled out are ordinary text.  They are ruled out under false-discovery control, stricter for
long strings, where the tests are sharp, than for short ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.llm.tables import stored
from sensor_warehouse.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"

#: Encodings from narrow to wide: pattern and alphabet.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    (r"^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    (r"^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (r"^[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
)
#: Least length of each class and the share of false rulings accepted in it.
LENGTHS = ((20, 0.2), (32, 0.1), (64, 0.05), (128, 0.01))
#: Steps per factor of ten in the histogram of p-values, and its last step.
STEPS, LAST = 20, 400


#: Matches gathered in one list.
LIST = 256


def spans(text: Column, pattern: str, kind: str, kept=None) -> Column:
    """All matches of ``pattern`` as ``start``, ``kind``, ``end``, ``found``, in code points.

    The pieces between the matches have known lengths, which place the matches.  ``kept`` tests a
    match; one that fails still uses up its characters.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    # Appending copies a list, so matches are gathered in short lists that are joined at the end.
    lists = once(pairs, lambda p: F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / LIST).cast("int")),
                                              lambda i: F.slice(p, i * LIST + 1, LIST)))
    span_list = "array<struct<start:long,kind:int,end:long,found:string>>"
    empty = F.array().cast(span_list)

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), pair["found"].alias("found"))
        good = pair["found"].isNotNull() & (kept(pair["found"]) if kept else F.lit(True))
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["out"], span)).otherwise(state["out"]).alias("out"))

    def add(state: Column, part: Column) -> Column:
        own = F.aggregate(part, F.struct(state["at"].alias("at"), empty.alias("out")), step)
        return once(own, lambda o: F.struct(o["at"].alias("at"), F.array_append(state["out"], o["out"]).alias("out")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span_list}>").alias("out"))
    return F.when(text.rlike(pattern), F.aggregate(lists, start, add, lambda state: F.flatten(state["out"]))).otherwise(empty)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out a single time, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / 2.5066282746 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(found: Column) -> Column:
    """Chance that a random string of its encoding looks at least as odd as ``found``."""
    body = F.rtrim(found, F.lit("="))
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(body.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    letters = F.transform(F.regexp_extract_all(body, F.lit("."), F.lit(0)), lambda c: F.call_function("locate", c, alphabet) - 1)

    def measured(s: Column) -> Column:
        codes, k, n = s["codes"], s["k"], F.size(s["codes"]).cast("double")
        squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda total, code: total + F.pow(
            n - F.size(F.array_remove(codes, code)), F.lit(2.0)))
        uneven = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes) - 1).alias("b"))
        high = F.size(F.filter(codes, lambda c: c >= k / 2)).cast("double")
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] >= k / 2) != (p["b"] >= k / 2)))
        mean = 1 + 2 * high * (n - high) / n
        deviation = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
        serial = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - (k - 1) / 2) * (p["b"] - (k - 1) / 2))
        serial = serial / ((k * k - 1) / 12) / F.sqrt(n - 1)
        least = F.least(upper_tail(uneven), 2 * upper_tail(F.abs((runs - mean) / deviation)), 2 * upper_tail(F.abs(serial)))
        return F.least(F.lit(1.0), 3 * least)

    state = F.array(F.struct(letters.alias("codes"), F.length(alphabet).cast("double").alias("k")))
    return F.element_at(F.transform(state, measured), 1)


def length_class(n: Column) -> Column:
    """Index in LENGTHS of the class of a length."""
    out = F.lit(0)
    for i, (least, _) in enumerate(LENGTHS[1:], 1):
        out = F.when(n >= least, i).otherwise(out)
    return out


def ruling_steps(counts: dict[tuple[int, int], int]) -> list[int]:
    """First histogram step at which each length class rules out randomness.

    Benjamini-Hochberg on binned p-values: the largest p-value that is at most the accepted share
    of the part of all strings with a p-value as low.
    """
    out = []
    for i, (_, share) in enumerate(LENGTHS):
        total = sum(n for (of, _), n in counts.items() if of == i)
        low, first = total, LAST + 1
        for step in range(LAST + 1):
            if low and 10 ** (-step / STEPS) <= share * low / total:
                first = step
                break
            low -= counts.get((i, step), 0)
        out.append(first)
    return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``kind`` as an index in KINDS, ``end``, ``found``).

    Other columns are ignored.  Null and empty texts have no spans, repeated rows are searched each
    on its own.  Random strings are reported only where no known pattern overlaps them.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(spans(text, ASSIGN, "assign", lambda f: F.length(F.regexp_extract(f, ASSIGN, 2)) >= 6),
                     spans(text, ACCESS, "access"), spans(text, HEX, "hex"))
    mixed = spans(text, CANDIDATE, "random", lambda f: f.rlike("[0-9]") & f.rlike("[A-Za-z]"))
    found = stored(docs.select("doc_id", known.alias("known"), mixed.alias("mixed"))
                   .withColumn("mixed", F.filter("mixed", lambda m: ~F.exists("known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))))
                   .withColumn("mixed", F.transform("mixed", lambda m: F.struct(
                       m.alias("span"), length_class(m["end"] - m["start"]).alias("of"), F.least(F.lit(LAST), F.floor(
                           -F.log10(F.greatest(randomness(m["found"]), F.lit(1e-30))) * STEPS)).cast("int").alias("step")))), "strings")
    counts = {(r["of"], r["step"]): r["count"] for r in found.select(F.explode("mixed").alias("m")).select("m.of", "m.step")
              .groupBy("of", "step").count().collect()}  # at most len(LENGTHS) * LAST rows
    ruled = F.array(*map(F.lit, ruling_steps(counts)))
    random = F.transform(F.filter("mixed", lambda m: m["step"] < F.element_at(ruled, m["of"] + 1)), lambda m: m["span"])
    return found.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def secrets(spark, tables: str) -> DataFrame:
    """Counts and a digest of the known patterns in every document, and all spans."""
    names = F.array(*map(F.lit, KINDS))

    def joined(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("spans", lambda s: s["kind"] < 3)
    return find_secrets(read_table(spark, tables, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
