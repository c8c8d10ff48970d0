"""Exploratory analysis: build the tables used to chart a training set."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.analysis import charts
from ridelens.analysis.correlation import correlation_matrices, label_correlations
from ridelens.analysis.durations import label_share_by_duration
from ridelens.analysis.projection import PROJECTED_FEATURES, project_trips, standardize
from ridelens.operators.features import compute_trip_profiles
from ridelens.operators.joins import label_trips
from ridelens.operators.labels import find_duplicate_labels, compute_label_balance
from ridelens.schema import LABEL, TRIP_ID
from ridelens.sources.delivery import DataFolder
from ridelens.sources.storage import stage
from ridelens.sources.versions import publish_tables


def write_report(
    spark: SparkSession, data_folder: str | DataFolder, report_path: str
) -> dict[str, DataFrame]:
    """Publish twelve tables to `report_path`, replacing any existing report, and return them as read from storage.

    Readings are enriched once; all trip-level tables are derived from the staged trip profiles.
    """
    readings, labels = DataFolder.of(spark, data_folder).dataset()
    trips = stage(label_trips(compute_trip_profiles(readings), labels, "left"))
    labelled = trips.dropna(subset=LABEL)
    table_builders = {
        "gyro_histograms": lambda: charts.gyro_histograms(readings),
        "trip_projection": lambda: project_trips(
            standardize(labelled.select(TRIP_ID, LABEL, *PROJECTED_FEATURES))
        ),
        "correlation_matrices": lambda: correlation_matrices(
            labelled, include_key=True
        ),
        "label_correlations": lambda: label_correlations(labelled),
        "duration_histogram": lambda: charts.duration_histogram(labelled),
        "duration_density": lambda: charts.duration_density(labelled),
        "logging_interval_histogram": lambda: charts.logging_interval_histogram(
            labelled
        ),
        "logging_interval_density": lambda: charts.logging_interval_density(labelled),
        "trip_length_histogram": lambda: charts.trip_length_histogram(trips),
        "label_share_by_duration": lambda: label_share_by_duration(labelled),
        "label_balance": lambda: compute_label_balance(labels),
        "duplicate_labels": lambda: find_duplicate_labels(labels),
    }
    return publish_tables(spark, report_path, table_builders)
