"""Connected components of a graph of ids."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.sources.storage import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for every non-root node, where the root is the smallest id in its component.

    `edges` has two id columns and is undirected. In each iteration, a node's parent is its smallest neighbour with a
    lower id. The edge to the parent is redirected to the grandparent, and every other edge moves to the parents of its
    endpoints. Path lengths halve until every component is a star. Each iteration is checkpointed to shared storage.
    """
    edges = (
        edges.toDF("one", "other")
        .filter("one != other")
        .select(*_orient_edge(F.col("one"), F.col("other")))
    )
    while True:
        # Checkpoint the parents so both joins use a plain shuffle, which lets Spark split a hub's skewed partition.
        parents = checkpoint(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        new_src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        new_dst = F.coalesce("above", "root")
        changed = (new_src != F.col("node")) | (new_dst != F.col("root"))
        grouped_edges = joined.filter(new_src != new_dst).groupBy(
            *_orient_edge(new_src, new_dst)
        )
        edges = checkpoint(grouped_edges.agg(F.bool_or(changed).alias("moved")))
        if not edges.agg(F.bool_or("moved")).first()[0]:
            return edges.drop("moved")


def _orient_edge(src: Column, dst: Column) -> tuple[Column, Column]:
    return F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for a graph that fits in a single task."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
