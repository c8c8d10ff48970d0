"""Random forests over trip features, stored as a plain table of tree nodes.

Spark ML trains the trees. Converting them to a table gives newly fitted and imported forests the same
storage format and scoring path.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.models.inputs import (
    VECTOR,
    sample_training_rows,
    feature_array,
    feature_vector,
    repartition_deterministically,
)
from ridelens.schema import LABEL, PREDICTION, TRIP_ID, require_columns
from ridelens.session import get_cores_per_job
from ridelens.sources.storage import checkpoint, create_scratch_folder
from ridelens.sources.tables import create_literal_table

log = logging.getLogger(__name__)

NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "feature_no",
    "threshold",
    "left_no",
    "right_no",
    "leaf_value",
)
NODE_SCHEMA = ", ".join(
    f"{name} {'bigint' if name.endswith('_no') else 'double'}" for name in NODE_COLUMNS
)
LEAF = -1

# At most this many nodes (40 bytes each) are broadcast at a time.
MAX_NODES = 4_000_000
# Evaluating splits for many trees is expensive enough to parallelize even with few trips.
TRIPS_PER_TASK = 300
# (trip, tree) pairs traversed per batch; small enough for them and their nodes to stay in the CPU cache.
TRAVERSAL_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class ForestSettings:
    """Training settings for any data size. `min_leaf` is in trips, and `bins` sets the candidate splits per feature.

    Tree size grows with the number of labelled trips, so `max_train_rows` caps the training set: larger
    inputs are sampled by id hash. Set `tasks` to make the forest reproducible across clusters.

    Each task sends a histogram for every node, however few trips it holds. If `tasks` is unset, a fit therefore uses
    at most one task per core, and divides the cores by `side_by_side`, the number of forests trained concurrently.
    """

    trees: int = 100
    min_leaf: int = 75
    depth: int = 30
    bins: int = 32
    seed: int = 0
    max_train_rows: int = 500_000
    tasks: int | None = None
    side_by_side: int = 1


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. A trip takes the left branch if `features[feature_no]` is at most `threshold`."""

    features: tuple[str, ...]
    nodes: DataFrame

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        features: Sequence[str],
        settings: ForestSettings = ForestSettings(),
    ) -> "Forest":
        """Train a forest on labelled trips, treating null and infinite features as 0.

        With 0/1 labels, regression trees choose the same splits as Gini impurity and their leaves
        hold the fraction of unsafe trips. Spark's classifier would merge sibling leaves that predict
        the same class, coarsening the probabilities used to rank trips.
        """
        spark = labelled_df.sparkSession
        require_columns(labelled_df, (*features, LABEL), "training trips")
        labelled_df, count = sample_training_rows(
            labelled_df, TRIP_ID, settings.max_train_rows, settings.seed
        )
        if not count:
            log.warning(
                "there are no labelled trips to learn from; the forest gives every trip even odds"
            )
            return cls(
                tuple(features),
                create_literal_table(
                    spark, [(0, 0, LEAF, 0.0, LEAF, LEAF, 0.5)], NODE_SCHEMA
                ),
            )
        estimator = RandomForestRegressor(
            featuresCol=VECTOR,
            numTrees=settings.trees,
            minInstancesPerNode=settings.min_leaf,
            maxDepth=settings.depth,
            maxBins=settings.bins,
            featureSubsetStrategy="sqrt",
            seed=settings.seed,
            # Otherwise each pass ships all trees to every task and traverses them from the root for each trip.
            cacheNodeIds=True,
        )
        train_df = labelled_df.select(TRIP_ID, LABEL, feature_vector(features))
        suggested_tasks = min(
            count // TRIPS_PER_TASK, get_cores_per_job(spark, settings.side_by_side)
        )
        model = estimator.fit(
            repartition_deterministically(
                train_df, TRIP_ID, settings.tasks, suggested_tasks
            )
        )
        return cls(tuple(features), build_node_table(spark, model))

    def score(self, trips: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add each trip's probability of being unsafe: its mean leaf value across all trees.

        A forest with more than `MAX_NODES` nodes is applied in batches of trees, with one pass over the trips each.
        """
        require_columns(trips, self.features, "trips to score")
        if self._mean_leaf is not None:
            return trips.withColumn(output_col, self._mean_leaf)
        tree_sizes = sorted(self.nodes.groupBy("tree_no").count().collect())
        summed_df = trips.withColumn(output_col, F.lit(0.0))
        for tree_ids in _batch_trees(tree_sizes):
            batch_nodes = self.nodes.filter(F.col("tree_no").isin(tree_ids)).toArrow()
            summed_df = checkpoint(
                summed_df.withColumn(
                    output_col, F.col(output_col) + self._leaf_sum(batch_nodes)
                )
            )
        return summed_df.withColumn(output_col, F.col(output_col) / len(tree_sizes))

    @cached_property
    def _mean_leaf(self) -> Column | None:
        """The prediction column for the whole forest, broadcast once, or None if it is too large to broadcast."""
        nodes = self.nodes.limit(MAX_NODES + 1).toArrow()
        if not nodes.num_rows:
            raise ValueError("the forest has no trees")
        return (
            self._leaf_sum(nodes) / len(nodes["tree_no"].unique())
            if nodes.num_rows <= MAX_NODES
            else None
        )

    def _leaf_sum(self, nodes: pa.Table) -> Column:
        broadcast_trees = self.nodes.sparkSession.sparkContext.broadcast(
            tuple(_Trees.link(nodes))
        )
        num_features = len(self.features)

        @F.arrow_udf("double")
        def leaf_sum(features: pa.Array) -> pa.Array:
            return pa.array(
                _Trees(*broadcast_trees.value).leaf_sums(
                    features.flatten().to_numpy().reshape(-1, num_features)
                )
            )

        return leaf_sum(feature_array(self.features))


def build_node_table(spark: SparkSession, model: MLWritable) -> DataFrame:
    """Convert a Spark ML ensemble of regression trees to a DataFrame with `NODE_COLUMNS`."""
    path = f"{create_scratch_folder(spark)}/trees"
    model.save(path)
    is_leaf = F.col("nodeData.leftChild") == LEAF
    nodes = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").cast("bigint"),
        F.col("nodeData.id").cast("bigint"),
        F.col("nodeData.split.featureIndex").cast("bigint"),
        F.when(is_leaf, 0.0).otherwise(
            F.get("nodeData.split.leftCategoriesOrThreshold", 0)
        ),
        F.col("nodeData.leftChild").cast("bigint"),
        F.col("nodeData.rightChild").cast("bigint"),
        F.when(is_leaf, F.col("nodeData.prediction")).otherwise(0.0),
    )
    return nodes.toDF(*NODE_COLUMNS)


def _batch_trees(tree_sizes: Sequence[tuple[int, int]]) -> Iterator[list[int]]:
    batch, remaining_capacity = [], MAX_NODES
    for tree, size in tree_sizes:
        if size > MAX_NODES:
            raise ValueError(f"tree {tree} alone has more than {MAX_NODES} nodes")
        if size > remaining_capacity:
            yield batch
            batch, remaining_capacity = [], MAX_NODES
        batch.append(tree)
        remaining_capacity -= size
    yield batch


class _Trees(NamedTuple):
    """Tree nodes as parallel arrays, with children stored as indices into those arrays."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def link(cls, nodes: pa.Table) -> "_Trees":
        sorted_nodes = nodes.sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        )
        tree, node, feature, threshold, left, right, value = (
            sorted_nodes[name].to_numpy() for name in NODE_COLUMNS
        )
        node_ids = np.unique(node)
        tree_offset = np.unique(tree, return_inverse=True)[1] * len(node_ids)
        keys, left_keys, right_keys = (
            tree_offset + np.searchsorted(node_ids, ids) for ids in (node, left, right)
        )
        left, right = np.searchsorted(keys, left_keys), np.searchsorted(
            keys, right_keys
        )
        return cls(np.flatnonzero(node == 0), feature, threshold, left, right, value)

    def leaf_sums(self, trips: np.ndarray) -> np.ndarray:
        """Return the sum of each trip's leaf values, traversing the trees in batches."""
        leaf_values = np.empty((len(trips), len(self.roots)))
        trees_per_batch = max(1, TRAVERSAL_BATCH_SIZE // max(1, len(trips)))
        for start in range(0, len(self.roots), trees_per_batch):
            leaf_values[:, start : start + trees_per_batch] = self._walk(
                trips, self.roots[start : start + trees_per_batch]
            )
        return leaf_values.sum(axis=1)

    def _walk(self, trips: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return each trip's leaf value in each of the given trees, descending one level per iteration."""
        current_nodes = np.tile(roots, len(trips))
        values = trips.ravel()
        row_offsets = np.repeat(np.arange(len(trips)) * trips.shape[1], len(roots))
        active = np.flatnonzero(self.feature[current_nodes] != LEAF)
        while active.size:
            node = current_nodes[active]
            goes_left = (
                values[row_offsets[active] + self.feature[node]] <= self.threshold[node]
            )
            current_nodes[active] = child = np.where(
                goes_left, self.left[node], self.right[node]
            )
            active = active[self.feature[child] != LEAF]
        return self.value[current_nodes].reshape(len(trips), len(roots))
