"""Vector search where rows share an id."""

import numpy as np

from sensor_warehouse.llm import vector_search


def test_repeated_ids_take_one_place():
    rows = np.array([[9]] * 12 + [[8]] + [[n] for n in range(7, 0, -1)])
    ids = np.array([5] * 12 + [5] + list(range(10, 17)))
    _, found, score = vector_search.block_top(np.array([[1]]), np.array([0]), rows, ids, 4)
    assert list(zip(found, score)) == [(5, 9), (10, 7), (11, 6), (12, 5)]
