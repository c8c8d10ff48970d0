"""Queries that profile a training set and report data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.analysis import quality
from ridelens.sources.tables import read_table


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings, labels, trips, and labelled trips available for training."""
    return quality.dataset_counts(
        read_table(spark, folder, "readings"), read_table(spark, folder, "trip_labels")
    )


def reading_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing value counts and min/max values for each sensor."""
    return quality.sensor_report(read_table(spark, folder, "readings"))


def unusable_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips with null or infinite features, which the random forest cannot use without imputation."""
    return quality.find_invalid_trips(read_table(spark, folder, "readings"))


def sequence_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report truncation and padding for five candidate sequence lengths."""
    return quality.sequence_coverage(read_table(spark, folder, "readings"))


def approx_sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles for each sensor by label."""
    return quality.sensor_quantiles(
        read_table(spark, folder, "readings"), read_table(spark, folder, "trip_labels")
    )


def approx_active_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active trips in each minute of elapsed trip time."""
    return quality.active_trips_per_minute(read_table(spark, folder, "readings"))
