"""Spelling variants against a comparison of every pair of words."""

import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from sensor_warehouse.llm import spellings


def counted(docs, slips=199, shortest=6, fewest=5):
    found = Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            if h % slips == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            found[run] += 1
    return {w: n for w, n in found.items() if len(w) >= shortest and n >= fewest}


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:]


def expected(words):
    near = {a: [b for b in words if one_apart(a, b)] for a in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda b: (-words[b], b), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None
    rows = set()
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, words[word], len(near[word]), words.get(form[word])))
    return rows


def test_near_words_match_pairwise_comparison(spark):
    rng = random.Random(2)
    words = {}
    for letters in ("ab", "abcdefgh", "étaoinñ"):
        for _ in range(60):
            word = "".join(rng.choices(letters, k=rng.randrange(6, 12)))
            for _ in range(6):
                words[word] = rng.choice([5, 6, 30, 200, 1500, 40_000])
                at, how = rng.randrange(len(word)), rng.randrange(3)
                word = word[:at] + ("" if how == 0 and len(word) > 6 else rng.choice(letters)) + word[at + (how > 0):]
    words["a" * 2000] = words["a" * 2001] = 7
    got = spellings.grouped_spellings(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(got) == len(words)
    assert {tuple(r) for r in got} == expected(words)


def test_words_of_a_table(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = spellings.spellings(spark, sf001).collect()
    assert len(got) > 100 and {tuple(r) for r in got} == expected(counted(docs))


def test_odd_rows(spark, odd_docs, no_docs):
    twice = odd_docs.union(odd_docs).union(odd_docs.select(F.lit(None).cast("long"), F.lit("Éclairs " * 9), *odd_docs.columns[2:]).limit(1))
    words = {r.word: r.n for r in spellings.word_counts(twice, shortest=4).collect()}
    assert words == {"word": 60_000, "Éclairs": 9}
    assert spellings.grouped_spellings(spellings.word_counts(no_docs)).count() == 0


def test_pivots_are_the_rarest_two_apart(spark):
    rng = random.Random(4)
    rows = []
    for i in range(200):
        places = rng.sample(range(1, 9), rng.randrange(3, 7))
        rows.append((i, [(rng.randrange(1, 50), "xy", p) for p in places]))
    frame = spark.createDataFrame(rows, "id int, prefix array<struct<freq: bigint, pair: string, place: int>>")
    for row in frame.select("prefix", spellings.pivots(F.col("prefix")).alias("two")).collect():
        a, b = row.two
        assert b.place - a.place >= 2
        assert a.freq + b.freq == min(x.freq + y.freq for x in row.prefix for y in row.prefix if y.place - x.place >= 2)
