"""Quality rules: word and line statistics, and the perplexity of an n-gram model.

The model is a modified Kneser-Ney model over characters, each taken as it stands.  Spark counts
the n-grams of every text and turns the counts into probabilities.  The tables grow with the corpus
and are never held in one place: texts are dealt into blocks, and each block meets only the n-grams
that occur in it, each of them once.

A document is judged by its own language: its bits per character must lie within a band around
the middle of that language's documents.  The band follows from how far they scatter, and is wider
for short texts, whose averages scatter more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensor_warehouse.llm.hashing import IS_SPACE, Run, per_text, text_runs, windows, words
from sensor_warehouse.llm.tables import stored
from sensor_warehouse.sources.tables import read_table

ORDER = 4
#: Half width of a language's band as a multiple of its documents' median deviation.
BAND = 5.0
#: Least median deviation, in bits over the root of the length, for languages with few or like documents.
LEAST_SPREAD = 1.0
#: Characters of text that one task scores at once.
BLOCK = 8 << 20
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Stands before the first character of a text; no character of its own.
START = "\uffff"
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(ORDER, 0, -1)], np.uint64)


def _gram_hashes(characters: np.ndarray) -> np.ndarray:
    """Hash of each n-gram, given as a row of ORDER code points."""
    return sum(characters[:, i].astype(np.uint64) * _FACTORS[i] for i in range(ORDER))


def text_grams(run: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram that ends at each character, as code points and hashed, and each text's bounds."""
    texts = [run.text(i).decode("utf-8", "replace").replace("\0", "\ufffd") for i in range(len(run))]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    before = START * (ORDER - 1)
    points = np.frombuffer("".join(before + t for t in texts).encode("utf-32-le"), np.uint32)
    if not bounds[-1]:
        return np.zeros((0, ORDER), np.uint32), np.zeros(0, np.uint64), bounds
    first = np.arange(bounds[-1]) + np.repeat(np.arange(len(texts)) * (ORDER - 1), np.diff(bounds))
    grams = np.lib.stride_tricks.sliding_window_view(points, ORDER)
    return grams[first], _gram_hashes(grams)[first], bounds


def _distinct_grams(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct n-grams of a column of texts and how often each occurs."""
    hashes, rows, counts = [np.zeros(0, np.uint64)], [np.zeros((0, ORDER), np.uint32)], [np.zeros(0, np.int64)]
    for run in text_runs(column):
        grams, hashed, _ = text_grams(run)
        found, at, n = np.unique(hashed, return_index=True, return_counts=True)
        hashes.append(found), rows.append(grams[at]), counts.append(n)
    _, at, of = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    grams = np.ascontiguousarray(np.concatenate(rows)[at]).view(f"<U{ORDER}").ravel()
    return pa.array(grams.tolist(), pa.string()), np.bincount(of, np.concatenate(counts), len(at)).astype(np.int64)


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """Count the n-grams of every text: ``gram``, ``n``."""

    def count(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).cast(pa.large_string()))
            size += batch.column(0).nbytes
            if size > BLOCK:
                yield pa.RecordBatch.from_arrays([*map(pa.array, _distinct_grams(pa.concat_arrays(held)))], ["gram", "n"])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, _distinct_grams(pa.concat_arrays(held)))], ["gram", "n"])

    return docs.select(text).mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discount(seen: DataFrame) -> Column:
    """Modified Kneser-Ney discount of a count, from how many n-grams occur once to four times."""
    held = {r["n"]: r["count"] for r in seen.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (held.get(k, 1) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    one, two, more = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.95, 2.95]).tolist()
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def fit_model(counts: DataFrame) -> DataFrame:
    """``gram`` and ``p``, the chance of its last character after the others, of every counted n-gram.

    A shorter n-gram counts once for each character seen before it.  Windows hold the characters
    seen after one context, so none is larger than the alphabet.
    """
    tables = [counts]
    for order in range(ORDER - 1, 0, -1):
        shorter = tables[0].groupBy(F.substring("gram", 2, order).alias("gram")).agg(F.count("*").alias("n"))
        tables.insert(0, stored(shorter, "ngrams"))
    below = None
    for order, seen in enumerate(tables, 1):
        after = Window.partitionBy(F.substring("gram", 1, order - 1))
        off, total = _discount(seen), F.sum("n").over(after)
        terms = seen.select("gram", ((F.col("n") - off) / total).alias("own"), (F.sum(off).over(after) / total).alias("rest"))
        if below is None:
            below = terms.select("gram", (F.col("own") + F.col("rest") / max(1, seen.count())).alias("p"))
        else:
            shorter = below.select(F.col("gram").alias("_gram"), F.col("p").alias("_p"))
            below = (terms.join(shorter, F.substring("gram", 2, order - 1) == F.col("_gram"))
                     .select("gram", (F.col("own") + F.col("rest") * F.col("_p")).alias("p")))
    return below


def repeated_words(hashed: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Per text, the words that lie in a window of ``size`` words found twice or more in it."""
    at, found = windows(hashed, bounds, size, False)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[at]
    own = found + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    ordered = np.sort(own)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = np.zeros(len(hashed) + size, bool)
    if len(twice):
        again = at[np.isin(own, twice)]
        for j in range(size):
            covered[again + j] = True
    return per_text(covered[:len(hashed)], bounds)


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def text_statistics(docs: DataFrame, window: int = 5) -> DataFrame:
    """Statistics of each text, one row per document.

    ``bits`` is the mean number of bits per character under the model of all texts; null for texts
    without any.
    """
    counts = stored(count_ngrams(docs), "ngrams")
    model = stored(fit_model(counts), "model")
    size = counts.agg(F.sum("n")).first()[0] or 0
    blocks = max(4 * docs.sparkSession.sparkContext.defaultParallelism, -(-size // BLOCK))
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), F.col("doc_id").cast("long"),
                        F.col("lang").cast("string"), "text")

    def ask(key, table):
        grams, _ = _distinct_grams(pa.concat_arrays([c.cast(pa.large_string()) for c in table.column("text").chunks]))
        return pa.table({"block": pa.array([key[0].as_py()] * len(grams), pa.int64()), "gram": grams})

    def measure(texts, known):
        grams = np.array(known.column("gram").to_pylist(), f"<U{ORDER}").view(np.uint32).reshape(-1, ORDER)
        hashed = _gram_hashes(grams)
        order = np.argsort(hashed)
        hashed, bits = hashed[order], -np.log2(known.column("p").to_numpy()[order])
        columns = [[np.zeros(0)] for _ in range(7)]
        for chunk in texts.column("text").chunks:
            for run in text_runs(chunk):
                found, bounds = words(run)
                _, own, characters = text_grams(run)
                length = np.diff(characters)
                in_words = ~IS_SPACE[run.data] & ((run.data & 0xC0) != 0x80)
                lines = per_text(run.data == 10, run.bounds)
                total = per_text(bits[np.searchsorted(hashed, own)], characters)
                for column, values in zip(columns, (
                        np.diff(bounds), per_text(in_words, run.bounds), per_text(SYMBOLS[run.data], run.bounds),
                        [_repeated_lines(run.text(i)) if lines[i] else 0 for i in range(len(run))],
                        repeated_words(found, bounds, window), length, total / np.maximum(length, 1))):
                    column.append(np.asarray(values))
        joined = [np.concatenate(c) for c in columns]
        return pa.table([texts.column("doc_id"), texts.column("lang"), *(pa.array(c.astype(np.int64)) for c in joined[:6]),
                         pa.array(joined[6].astype(float), mask=joined[5] == 0)], ["doc_id", "lang", *COUNTS, "bits"])

    asked = dealt.groupBy("block").applyInArrow(ask, "block long, gram string")
    schema = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", bits double"
    return dealt.groupBy("block").cogroup(asked.join(model, "gram").select("block", "gram", "p").groupBy("block")).applyInArrow(measure, schema)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars")


def judge_quality(docs: DataFrame, min_words: int = 10, max_repeated: int = 20, band: float = BAND) -> DataFrame:
    """Judge every document of ``doc_id``, ``text`` and ``lang``; other columns are ignored.

    Returns ``doc_id``, ``lang``, the counts, ``perplexity`` (per character), ``base_failed``
    (fewer than ``min_words`` words, or more than ``max_repeated`` per cent of them in repeated
    windows) and ``kept``.  Texts that are null or empty have no words and fail.  A null language
    is a language of its own.  Repeated rows are judged alike, each on its own row.  Equal texts
    count once towards the band of their language.
    """
    measured = stored(text_statistics(docs), "quality")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))

    def median(values: DataFrame, value: Column, name: str) -> DataFrame:
        binned = values.groupBy("lang", F.round(value * 256).alias("_bin")).agg(F.count("*").alias("_n"))
        return binned.groupBy(F.col("lang").alias(f"{name}_lang")).agg((F.expr("percentile(_bin, 0.5, _n)") / 256).alias(name))

    def with_median(rows: DataFrame, medians: DataFrame, name: str) -> DataFrame:
        return rows.join(medians, F.col("lang").eqNullSafe(F.col(f"{name}_lang")), "left")

    sound = measured.where(~failed).select("lang", "n_chars", "bits").distinct()
    middle = median(sound, F.col("bits"), "_middle")
    off = F.abs(F.col("bits") - F.col("_middle")) * F.sqrt("n_chars")
    spread = median(with_median(sound, middle, "_middle"), off, "_spread")
    fits = off <= band * F.greatest(F.col("_spread"), F.lit(LEAST_SPREAD))
    return (with_median(with_median(measured, middle, "_middle"), spread, "_spread")
            .withColumn("perplexity", F.pow(F.lit(2.0), "bits")).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(True)))
            .drop("_middle_lang", "_middle", "_spread_lang", "_spread", "bits"))


def quality_verdicts(spark, tables: str) -> DataFrame:
    """Verdict and statistics of every document of a table folder."""
    return judge_quality(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "perplexity", "lang")
