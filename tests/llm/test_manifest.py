"""The manifest against hashes worked out row by row."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from sensor_warehouse.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(nodes, fan_out=2):
    """Root, and for each leaf its siblings (left, right) from the lowest level up."""
    steps, of = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(of):
            run = at - at % fan_out
            steps[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + fan_out])))
            of[i] = at // fan_out
        nodes = [sha(*nodes[i:i + fan_out]) for i in range(0, len(nodes), fan_out)]
    return nodes[0], steps


def expected(docs):
    trees = {}
    for d in docs:
        changed = d["n_chars"]
        if changed is not None and zlib.crc32(str(d["doc_id"]).encode()) % 7 == 0:
            changed += 1
        trees.setdefault(d["lang"], []).append((d["doc_id"], *[
            leaf(d["doc_id"], d["source"], d["lang"], n, d["text"]) for n in (d["n_chars"], changed)]))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    inner = {x: tree([t[1] for t in sorted(trees[x])]) for x in langs}
    root, outer = tree([inner[x][0] for x in langs])
    rows = []
    for x, above in zip(langs, outer, strict=True):
        for (doc, own, found), below in zip(sorted(trees[x]), inner[x][1], strict=True):
            node = found
            for left, right in below + above:
                node = sha(left, node, right)
            rows.append((doc, own, inner[x][0], root, sha(*[a + b for a, b in below + above]), node, node == root))
    return sorted(rows)


@pytest.mark.parametrize("levels", [2, 10])
def test_check_of_a_table(spark, sf001, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    docs = [r.asDict() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    rows = sorted(tuple(r) for r in manifest.tamper_check(spark, sf001).collect())
    assert rows == expected(docs)
    assert {r[-1] for r in rows} == {True, False}


def test_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.union(odd_docs.limit(3))
    rows = manifest.manifest(docs).select("doc_id", "leaf", "root", manifest.folded(F.col("found"), F.col("steps")).alias("again")).collect()
    given = [r.asDict() for r in docs.collect()]
    want = expected([{**d, "n_chars": None} for d in given])
    assert sorted((r.doc_id, r.leaf, r.root) for r in rows) == [(w[0], w[1], w[3]) for w in want]
    assert all(r.again == r.root for r in rows)
    assert manifest.manifest(no_docs).count() == 0


@pytest.mark.parametrize("size", [1, 2, 9, 10, 28])
def test_wider_runs(spark, monkeypatch, size):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    hashes = [sha(str(i)) for i in range(size)]
    leaves = spark.createDataFrame([("t", i, size, h) for i, h in enumerate(hashes)], "tree string, at long, size long, hash string")
    rows = manifest.trees(leaves, 3).orderBy("at").collect()
    root, steps = tree(hashes, 3)
    assert [(r.root, [tuple(s) for s in r.steps]) for r in rows] == [(root, s) for s in steps]
