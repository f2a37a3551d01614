"""Mixing, packing, sharding, vector search, web pages and the whole pipeline."""

import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensor_warehouse.llm import main_text, mixing, packing, sharding, vector_search


def test_sources_come_near_their_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(i, ["a", "b", None][i % 3 if i % 2 else 0], "w " * int(n)) for i, n in enumerate(rng.integers(1, 40, 900))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
    per = mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"),
                                      F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert sum(r.target for r in per) == pytest.approx(1.5 * sum(r["size"] for r in per))
    assert all(abs(r.taken - r.target) <= 80 and r.target <= 2 * r["size"] for r in per)
    assert mixing.take_copies(docs, mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_pieces_hold_the_tokenizer_ids(spark, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    texts = [r.text or "" for r in odd_docs.orderBy("doc_id").collect()]
    texts += ["it's <|endoftext|> A<|EndOfText|>b don't. ÉCOLE, naïve... İstanbul ΣΑΣ. éa 5th [x] 'scarf"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.piece): r for r in packing.packed_sequences(docs).collect()}
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 2048)):
            row, part = got.pop((i, piece)), ids[at:at + 2048]
            assert (row.start, row.length, row.ids_crc32) == (at, len(part), zlib.crc32(part.tobytes()))
    assert not got


def test_plan_equals_best_fit_of_single_pieces():
    rng = np.random.default_rng(4)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 2049, 300), rng.integers(1, 50, 300))}
    plan = packing.plan_sequences(counts)
    used: dict[int, list] = {}
    for i, (length, rank, pieces, first, offset) in enumerate(plan):
        last = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[length]
        for n in range(last - rank):
            used.setdefault(first + n // pieces, []).append((offset + n % pieces * length, length))
    for parts in used.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    rooms: list[int] = []
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        at = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else 2048) - length)
    assert len(used) == len(rooms)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = np.random.default_rng(6)
    rows = [(i, "x" * int(n)) for i, n in enumerate(rng.integers(0, 300, 3000))]
    found = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string"), shards=5).toPandas()
    found["text"] = found["doc_id"].map(dict(rows))
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert (found.groupby("text")["shard"].nunique() == 1).all()
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard")["slot"])


def test_fixed_capacity_opens_few_shards():
    runs = sharding.plan_shards({60: 3, 40: 3, 30: 1}, capacity=100)
    assert len(set(runs[:, 2])) == 4


def test_products_match_full_comparison(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(700, 24)).round(2)
    vectors[5] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 24), (902, [float("nan")] * 24), (1000, [1.0])]
    found = vector_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0)
    whole = np.floor(vectors * 1024).astype(int)
    want = []
    for q in range(0, 700, 100):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -score)) if i != q][:10]
        want += [(q, rank, int(i), int(score[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_main_text_of_a_page(spark):
    story = "<article><header><h1>Big&nbsp;news</h1></header><p>One &amp; two<br>three<p>Last.</article>"
    page = ('<html><head><title>t</title></head><body><header>Site</header><nav><a>Home</a></nav><div class="cookie-notice">OK?</div>'
            f'<script>var a="<p>x</p>"</script>{story}<section id="comments"><p>First!</p></section><footer>c</footer></body></html>')
    plain = [f'<body><div><b>Our site</b> since 1999</div><div><p>Text {i}</p></div></body>' for i in range(20)]
    rows = [(0, "http://a.example/1", page), (1, None, None), (2, "", "")] + [
        (10 + i, f"https://b.example/{i}", p) for i, p in enumerate(plain)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "Big news\nOne & two three\nLast." and found[1] == found[2] == ""
    assert [found[10 + i] for i in range(20)] == [f"Text {i}" for i in range(20)]


def test_odd_and_no_rows(odd_docs, no_docs):
    for operator in (mixing.mix_sources, packing.packed_sequences, sharding.sharded):
        assert operator(odd_docs).select("doc_id").distinct().count() == odd_docs.count()
        assert operator(no_docs).count() == 0


def test_stages_pass_on_the_columns_of_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns, name
        docs = out
    assert 0 < docs.count()
