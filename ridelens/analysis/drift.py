"""Per-feature drift detection between training trips and newly delivered trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.numeric import finite_or_null
from ridelens.operators.features import TRIP_FEATURES, unpivot_features
from ridelens.operators.ranking import median, compute_running_counts
from ridelens.sources.storage import stage
from ridelens.sources.tables import create_literal_table

DATASET_SIDES = ("train", "delivered")


def feature_drift(
    training: DataFrame,
    delivered: DataFrame,
    features: Sequence[str] = TRIP_FEATURES,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute each feature's exact median and counts of finite and unusable values in both datasets.

    `ks_distance` is the exact Kolmogorov-Smirnov distance between the datasets, with values within `tolerance`
    of each other treated as ties. It is null if either dataset has no finite values.
    """
    train_df, delivered_df = (
        unpivot_features(trips, features).withColumn("side", F.lit(side))
        for side, trips in zip(DATASET_SIDES, (training, delivered))
    )
    values_df = stage(
        train_df.union(delivered_df).withColumn("value", finite_or_null("value"))
    )

    # Add a copy of each value shifted up by `tolerance`, where the other dataset's CDF already includes near ties.
    points_df = values_df.dropna().withColumn("lifted", F.explode(F.lit([False, True])))
    points_df = points_df.withColumn(
        "value", F.col("value") + F.when(F.col("lifted"), tolerance).otherwise(0)
    )
    count_conditions = {
        side: _is_side(side) & ~F.col("lifted") for side in DATASET_SIDES
    }
    count_conditions |= {
        f"{side}_lifted": _is_side(side) & F.col("lifted") for side in DATASET_SIDES
    }
    cdf_diffs = (
        _fraction_of_total(f"{side}_lifted") - _fraction_of_total(other)
        for side, other in (DATASET_SIDES, DATASET_SIDES[::-1])
    )
    medians = (median("value", side).alias(f"{side}_median") for side in DATASET_SIDES)
    ranked_df = compute_running_counts(points_df, "feature", "value", count_conditions)
    stats_df = ranked_df.groupBy("feature").agg(
        *medians, F.max(F.greatest(*cdf_diffs)).alias("ks_distance")
    )

    null_checks = {"trips": F.isnotnull("value"), "unusable": F.isnull("value")}
    count_exprs = {
        f"{side}_{name}": F.count_if(_is_side(side) & null_checks[name])
        for name in null_checks
        for side in DATASET_SIDES
    }
    counts_df = values_df.groupBy("feature").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    features_df = create_literal_table(
        values_df.sparkSession, zip(features), "feature string"
    )
    return (
        features_df.join(counts_df, "feature", "left")
        .fillna(0)
        .join(stats_df, "feature", "left")
    )


def _is_side(side: str) -> Column:
    return F.col("side") == side


def _fraction_of_total(name: str) -> Column:
    return F.try_divide(name, f"{name}_total")
