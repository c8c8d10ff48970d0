"""A fitted sequence network, applied to any number of trips in Arrow batches."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.numeric import logistic, weighted_sum
from ridelens.models.inputs import STEPS
from ridelens.models.layers import (
    EMBEDDING_SIZE,
    WEIGHT_COUNT,
    infer,
    sequences,
    split_layers,
)
from ridelens.schema import PREDICTION
from ridelens.sources.tables import create_literal_table

WEIGHT_COLUMNS = ("layer", "tap", "in_unit", "out_unit", "weight")
WEIGHT_SCHEMA = (
    "layer string, tap bigint, in_unit bigint, out_unit bigint, weight double"
)
BIAS_UNIT = -1

EMBEDDING = "embedding"
EMBEDDING_FEATURES = tuple(f"cnn_result_{unit}" for unit in range(EMBEDDING_SIZE))


def _weight_index_map() -> dict[tuple[str, int, int, int], int]:
    """Map each (layer, tap, in_unit, out_unit) to its index in the weight vector."""
    index_map = {}
    for name, layer in split_layers(np.arange(WEIGHT_COUNT)).items():
        index_map |= {
            (name, *coords): index for coords, index in np.ndenumerate(layer.kernel)
        }
        index_map |= {
            (name, 0, BIAS_UNIT, unit): index for unit, index in enumerate(layer.bias)
        }
    return index_map


@dataclass(frozen=True, eq=False)
class Network:
    """The network's 1,345 weights. The final layer's weights are NaN in an embedding-only network."""

    weights: np.ndarray

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "Network":
        """Load a network from `WEIGHT_COLUMNS`, raising an error if the weights do not match the architecture."""
        rows = weights_df.select(*WEIGHT_COLUMNS).limit(WEIGHT_COUNT + 1).collect()
        index_map = _weight_index_map()
        weights = np.full(WEIGHT_COUNT, np.nan)
        for *key, weight in rows:
            if tuple(key) not in index_map:
                raise ValueError(f"unknown or repeated network weight {tuple(key)}")
            weights[index_map.pop(tuple(key))] = weight
        incomplete_layers = sorted({layer for layer, *_ in index_map} - {"final"})
        if incomplete_layers:
            raise ValueError(
                f"the network lacks weights in layer(s) {', '.join(incomplete_layers)}"
            )
        return cls(weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per weight, in the format that `from_table` reads."""
        rows = [
            (*key, float(self.weights[index]))
            for key, index in _weight_index_map().items()
        ]
        return create_literal_table(
            spark, [row for row in rows if not np.isnan(row[-1])], WEIGHT_SCHEMA
        )

    def embed(self, trips: DataFrame) -> DataFrame:
        """Add `embedding`, the 16 hidden layer activations, to trips with `STEPS`."""
        return trips.withColumn(EMBEDDING, self._embedding())

    def embed_as_features(self, trips: DataFrame) -> DataFrame:
        """Replace `STEPS` with one feature column per embedding dimension."""
        feature_cols = {
            name: F.col(EMBEDDING)[unit] for unit, name in enumerate(EMBEDDING_FEATURES)
        }
        return self.embed(trips).withColumns(feature_cols).drop(EMBEDDING, STEPS)

    def score(self, trips: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add each trip's probability of being unsafe."""
        final_layer = split_layers(self.weights)["final"]
        if np.isnan(self.weights).any():
            raise ValueError(
                "this network has no final layer, so it can embed trips but not score them"
            )
        hidden = [F.col(EMBEDDING)[unit] for unit in range(EMBEDDING_SIZE)]
        log_odds = weighted_sum(hidden, final_layer.kernel.ravel()) + float(
            final_layer.bias[0]
        )
        return (
            self.embed(trips).withColumn(output_col, logistic(log_odds)).drop(EMBEDDING)
        )

    def _embedding(self) -> Column:
        weights = self.weights

        @F.arrow_udf("array<double>")
        def embedding(steps: pa.Array) -> pa.Array:
            hidden, _ = infer(weights, sequences(steps))
            offsets = np.arange(0, hidden.size + 1, EMBEDDING_SIZE, np.int32)
            return pa.ListArray.from_arrays(offsets, hidden.ravel())

        # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each extracted element.
        return embedding.asNondeterministic()(STEPS)
