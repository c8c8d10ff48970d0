"""Queries for the exploratory charts: correlations, projections and distributions."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.analysis import charts, correlation, durations, projection
from ridelens.jobs.explore import write_report
from ridelens.operators.features import compute_trip_profiles, compute_trip_timings
from ridelens.operators.joins import label_trips
from ridelens.plans.trips import labelled_trip_features
from ridelens.schema import LABEL, TRIP_ID
from ridelens.session import run_concurrently
from ridelens.sources.storage import checkpoint, create_scratch_folder
from ridelens.sources.tables import create_literal_table, read_table


def _load_labelled_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return label_trips(
        compute_trip_profiles(read_table(spark, folder, "readings")),
        read_table(spark, folder, "trip_labels"),
    )


def _load_labelled_timings(spark: SparkSession, folder: str) -> DataFrame:
    return label_trips(
        compute_trip_timings(read_table(spark, folder, "readings")),
        read_table(spark, folder, "trip_labels"),
    )


def correlation_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlation matrices of the per-trip signal means, maxima and spreads to identify redundant features."""
    return correlation.correlation_matrices(
        _load_labelled_profiles(spark, folder), include_key=True
    )


def label_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of each trip statistic with the unsafe label."""
    return correlation.label_correlations(_load_labelled_profiles(spark, folder))


def label_share_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shares of safe and unsafe trips in two-minute duration bins."""
    return durations.label_share_by_duration(_load_labelled_timings(spark, folder))


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the maximum and spread features of labelled trips to z-scores."""
    trips = labelled_trip_features(spark, folder).select(
        TRIP_ID, LABEL, *projection.PROJECTED_FEATURES
    )
    return projection.standardize(checkpoint(trips))


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the feature loadings of the first two principal components."""
    return projection.PrincipalComponents.fit(
        standardized_features(spark, folder)
    ).loadings(spark)


def trip_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each labelled trip onto the first two principal components."""
    return projection.project_trips(standardized_features(spark, folder))


def trip_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group trips into two unsupervised clusters and return them with the labels for comparison."""
    return projection.cluster_trips(standardized_features(spark, folder))


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of log duration for safe and unsafe trips."""
    return charts.duration_histogram(checkpoint(_load_labelled_timings(spark, folder)))


def duration_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the density of log duration for safe and unsafe trips."""
    return charts.duration_density(checkpoint(_load_labelled_timings(spark, folder)))


def logging_interval_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of the logging interval for safe and unsafe trips."""
    return charts.logging_interval_histogram(
        checkpoint(_load_labelled_timings(spark, folder))
    )


def logging_interval_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the density of the logging interval for safe and unsafe trips."""
    return charts.logging_interval_density(
        checkpoint(_load_labelled_timings(spark, folder))
    )


def trip_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of the number of readings per trip, including outliers."""
    return charts.trip_length_histogram(
        compute_trip_timings(read_table(spark, folder, "readings"))
    )


def gyro_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of the raw gyroscope values per trip and axis, along with the bias."""
    return charts.gyro_histograms(read_table(spark, folder, "readings"))


def approx_gyro_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the density of each gyroscope axis across all trips."""
    return charts.gyro_density(read_table(spark, folder, "readings"))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of the external trip scores."""
    return charts.score_histogram(read_table(spark, folder, "outside_scores"))


def exploration_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full analysis report and return the name and row count of each table."""
    tables = write_report(spark, folder, create_scratch_folder(spark))
    row_counts = run_concurrently(spark, lambda table: table.count(), tables.values())
    return create_literal_table(
        spark, zip(tables, row_counts), "report_table string, row_count bigint"
    )
