"""Standardization, PCA and k-means clustering of trip features, for assessing class separability."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.analysis.correlation import pairwise_correlations
from ridelens.functions.motion import magnitude
from ridelens.functions.numeric import is_finite, weighted_sum
from ridelens.models.inputs import VECTOR, feature_vector, repartition_deterministically
from ridelens.operators.features import TRIP_FEATURES, select_features
from ridelens.schema import TRIP_ID
from ridelens.sources.tables import create_literal_table

PROJECTED_FEATURES = tuple(select_features(TRIP_FEATURES, "_(max|std)$"))

# K-means converges when no centroid moves further than this. Set well above the rounding error from summation order.
KMEANS_TOLERANCE = 1e-5
TRIPS_PER_TASK = 6000


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def standardize(
    trips: DataFrame, columns: Sequence[str] = PROJECTED_FEATURES
) -> DataFrame:
    """Replace `columns` with z-scores (population standard deviation), keeping only trips where all are finite.

    Constant columns become 0. This eagerly scans `trips` once, so checkpoint expensive inputs first.
    """
    finite_df = trips.filter(F.forall(F.array(*columns), is_finite))
    stats = finite_df.agg(
        *(F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in columns)
    ).first()
    z_scores = {
        name: (F.col(name) - mean) / stddev if has_variance and stddev else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(columns, stats)
    }
    return finite_df.withColumns(z_scores)


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA model for centred columns. Each component is signed so that its largest absolute loading is positive."""

    columns: tuple[str, ...]
    directions: np.ndarray
    variance_shares: tuple[float | None, ...]

    @classmethod
    def fit(
        cls,
        standardized: DataFrame,
        columns: Sequence[str] = PROJECTED_FEATURES,
        k: int = 2,
    ) -> "PrincipalComponents":
        """Fit the top `k` components. Only the covariance matrix is collected, so driver memory is independent of row count."""
        pairs = [(a, b) for a in columns for b in columns]
        pair_stats = pairwise_correlations(standardized, pairs).collect()
        covariance_by_pair = {
            (row.column_a, row.column_b): row.covariance or 0.0 for row in pair_stats
        }
        covariance = np.array([covariance_by_pair[pair] for pair in pairs]).reshape(
            len(columns), -1
        )
        variances, eigenvectors = np.linalg.eigh(covariance)
        directions = np.array(
            [
                vector * np.sign(vector[np.abs(vector).argmax()])
                for vector in eigenvectors.T[::-1][:k]
            ]
        )
        total_variance = covariance.trace()
        variance_ratios = tuple(
            float(max(variance, 0) / total_variance) if total_variance else None
            for variance in variances[::-1][:k]
        )
        return cls(tuple(columns), directions, variance_ratios)

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, with the loading and the explained variance ratio."""
        rows = [
            (component, name, loading, variance_ratio)
            for component, (direction, variance_ratio) in enumerate(
                zip(self.directions.tolist(), self.variance_shares), start=1
            )
            for name, loading in zip(self.columns, direction)
        ]
        return create_literal_table(
            spark,
            rows,
            "component int, feature string, loading double, variance_share double",
        )

    def project(self, standardized: DataFrame) -> DataFrame:
        """Replace the feature columns with the principal component scores `pc1`, `pc2`, ..."""
        component_cols = {
            f"pc{i}": weighted_sum(self.columns, weights)
            for i, weights in enumerate(self.directions, start=1)
        }
        return standardized.withColumns(component_cols).drop(*self.columns)


def project_trips(
    standardized: DataFrame, columns: Sequence[str] = PROJECTED_FEATURES, k: int = 2
) -> DataFrame:
    """Replace `columns` with their projection onto the first `k` principal components."""
    return PrincipalComponents.fit(standardized, columns, k).project(standardized)


def cluster_trips(
    standardized: DataFrame,
    columns: Sequence[str] = PROJECTED_FEATURES,
    k: int = 2,
    seed: int = 0,
    max_iter: int = 500,
    num_partitions: int | None = None,
) -> DataFrame:
    """Replace `columns` with each trip's k-means `cluster_no` and its `distance` to the centroid.

    Clusters are numbered in order of their smallest trip id. Fewer than two distinct points yield a single cluster.
    Raises `ConvergenceError` if k-means does not converge within `max_iter` iterations.
    """
    trips = standardized.withColumn(VECTOR, feature_vector(columns))
    point = F.array(*columns)
    trip_count, has_distinct_points = trips.agg(
        F.count("*"), F.min(point) < F.max(point)
    ).first()
    if not has_distinct_points:
        return standardized.drop(*columns).withColumns(
            {"cluster_no": F.lit(0), "distance": F.lit(0.0)}
        )
    kmeans = KMeans(
        featuresCol=VECTOR,
        predictionCol="_found",
        k=k,
        seed=seed,
        initSteps=5,
        tol=KMEANS_TOLERANCE,
    )
    model = kmeans.setMaxIter(max_iter + 1).fit(
        repartition_deterministically(
            trips, TRIP_ID, num_partitions, trip_count // TRIPS_PER_TASK
        )
    )
    if model.summary.numIter > max_iter:
        raise ConvergenceError(f"k-means has not settled after {max_iter} passes")
    clustered_df = model.transform(trips)
    raw_cluster_id = F.col("_found")
    cluster_order = [
        cluster_id
        for _, cluster_id in sorted(
            clustered_df.groupBy(raw_cluster_id)
            .agg(F.min(TRIP_ID).alias(TRIP_ID))
            .select(TRIP_ID, raw_cluster_id)
            .collect()
        )
    ]
    centroid = F.lit([centroid.tolist() for centroid in model.clusterCenters()])[
        raw_cluster_id
    ]
    cluster_cols = {
        "cluster_no": (F.array_position(F.lit(cluster_order), raw_cluster_id) - 1).cast(
            "int"
        ),
        "distance": magnitude(
            *(F.col(name) - centroid[i] for i, name in enumerate(columns))
        ),
    }
    return clustered_df.withColumns(cluster_cols).drop(*columns, VECTOR, "_found")
