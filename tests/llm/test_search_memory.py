"""Vector search over blocks where most pairs have to be compared."""

import tracemalloc

import numpy as np

from sensor_warehouse.llm import vector_search


def test_large_blocks_need_bounded_memory():
    rows = np.random.default_rng(5).integers(-900, 900, (2_048, 64))
    ids = np.arange(len(rows))
    tracemalloc.start()
    try:
        asked, found, score = vector_search.block_top(rows, ids, rows, ids)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 300e6
    products = rows @ rows.T
    np.fill_diagonal(products, -10 ** 12)
    assert (score.reshape(-1, 10) == -np.sort(-products, axis=1)[:, :10]).all()
    assert (products[asked, found] == score).all()
