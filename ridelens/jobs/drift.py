"""Drift job: compare newly delivered data with the training data before relying on a model's scores."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.analysis.drift import feature_drift
from ridelens.operators.features import trip_features
from ridelens.sources.delivery import DataFolder


def check_drift(
    spark: SparkSession,
    training_folder: str | DataFolder,
    delivered_folder: str | DataFolder,
) -> DataFrame:
    """Compute `feature_drift` between two folders. Features of sensors missing from the delivery count as unusable."""
    training_df = DataFolder.of(spark, training_folder).readings()
    delivered_df = DataFolder.of(spark, delivered_folder).readings(all_columns=False)
    return feature_drift(trip_features(training_df), trip_features(delivered_df))
