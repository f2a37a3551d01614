"""Shares of huge groups, empty vectors, and columns that pass through the pipeline."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from sensor_warehouse.llm import sharding, vector_search


def filled(counts, shards):
    """Bytes in each shard of a plan."""
    plan = sharding.plan_shards(counts, shards)
    sizes = np.zeros(shards, np.int64)
    for size, own in {s: plan[plan[:, 0] == s] for s in counts}.items():
        ends = np.append(own[1:, 1], counts[size])
        np.add.at(sizes, own[:, 2], size * (ends - own[:, 1]))
    return sizes


def test_a_huge_group_leaves_no_shard_empty():
    sizes = filled({1_000_000: 1, 100: 20_000}, 24)
    assert sizes.max() == 1_000_000 and sizes.sum() == 3_000_000
    rest = np.sort(sizes)[:-1]
    assert rest.max() - rest.min() <= 100
    assert sorted(filled({900: 2, 500: 1, 10: 30}, 4)) == [300, 500, 900, 900]
    assert filled({7: 1}, 3).sum() == 7 and filled({}, 3).sum() == 0


def test_vectors_without_components_score_zero(spark):
    rows = [(i, []) for i in range(4)] + [(4, [1.0]), (5, None), (6, [None]), (None, [])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    found = vector_search.top_products(frame, F.col("vec_id") == 0, 2).collect()
    assert [tuple(r) for r in sorted(found, key=lambda r: r["rank"])] == [(0, 1, 1, 0), (0, 2, 2, 0)]
    assert vector_search.top_products(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_extra_columns_pass_through_every_stage(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(60)
    names = ["_id", "_rejected", "_copies", "copies", "kept", "component_id", "row", "docs"]
    wide = docs.select("*", *[F.lit(n).alias(n) for n in names])
    for rows in (wide, wide.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, sf001)
            assert rows.columns == wide.columns
            rows = rows.checkpoint()
            assert rows.where("_id <> '_id' OR copies <> 'copies'").isEmpty()
        assert corpus_pipeline.STAGES[-1][1](spark, rows, sf001).columns[0] == "doc_id"
