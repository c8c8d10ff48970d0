"""Tests that scoring a forest in batches of trees matches naive traversal and bounds memory use."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ridelens.models.forest import LEAF, NODE_COLUMNS, _Trees

TREES, FEATURES = 200, 4


@pytest.fixture(scope="module")
def trees():
    rng = np.random.default_rng(0)
    nodes = [
        (
            tree,
            i,
            (tree + i) % FEATURES if i < 10 else LEAF,
            threshold,
            2 * i + 1,
            2 * i + 2,
            value,
        )
        for tree in range(TREES)
        for i, (threshold, value) in enumerate(rng.random((21, 2)))
    ]
    return _Trees.link(
        pa.Table.from_pylist([dict(zip(NODE_COLUMNS, node)) for node in nodes])
    )


def traverse_tree(trees, trip, node):
    while trees.feature[node] != LEAF:
        node = (
            trees.left
            if trip[trees.feature[node]] <= trees.threshold[node]
            else trees.right
        )[node]
    return trees.value[node]


@pytest.mark.parametrize("count", [0, 1, 300])
def test_leaf_sums_match_naive_traversal(trees, count):
    trips = np.random.default_rng(1).random((count, FEATURES))
    expected = [
        sum(traverse_tree(trees, trip, root) for root in trees.roots) for trip in trips
    ]
    assert trees.leaf_sums(trips).tolist() == pytest.approx(expected, abs=1e-10)


def test_full_batch_peak_memory_is_close_to_leaf_matrix_size(trees):
    trips = np.random.default_rng(1).random((10_000, FEATURES))
    tracemalloc.start()
    try:
        trees.leaf_sums(trips)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.2 * len(trips) * TREES * trips.itemsize
