"""Queries that evaluate externally supplied trip-level and reading-level scores against the labels."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.analysis import durations
from ridelens.jobs.evaluate import Evaluation, evaluate
from ridelens.operators import episodes, metrics, top_scores
from ridelens.operators.features import compute_trip_timings
from ridelens.operators.joins import (
    combine_features,
    label_predictions,
    label_readings,
    label_trips,
)
from ridelens.schema import LABEL, PREDICTION, ROW_SCORE, TRIP_ID
from ridelens.sources.storage import checkpoint
from ridelens.sources.tables import create_literal_table, read_table


def _read_labelled_reading_scores(spark: SparkSession, folder: str) -> DataFrame:
    return label_readings(
        read_table(spark, folder, "outside_reading_scores"),
        read_table(spark, folder, "trip_labels"),
    )


def evaluate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the evaluate job on the external trip scores and return its report."""
    report = evaluate(
        spark, f"{folder}/outside_scores.parquet", f"{folder}/trip_labels.parquet"
    )
    count_fields_ddl = ", ".join(
        f"{name} bigint" for name in Evaluation._fields if name != "auc"
    )
    return create_literal_table(spark, [report], f"{count_fields_ddl}, auc double")


def predictions_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Join each trip's prediction to its ground-truth label."""
    return label_predictions(
        read_table(spark, folder, "outside_scores"),
        read_table(spark, folder, "trip_labels"),
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full ROC curve of the trip scores."""
    return metrics.roc_curve(predictions_with_labels(spark, folder))


def auc_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the AUC per duration bin, to check whether the model has predictive power beyond trip duration."""
    timings = compute_trip_timings(read_table(spark, folder, "readings"))
    return durations.auc_by_duration(
        combine_features(predictions_with_labels(spark, folder), timings)
    )


def reading_level_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact AUC of the reading-level scores."""
    return metrics.auc_table(_read_labelled_reading_scores(spark, folder), ROW_SCORE)


def approx_reading_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the reading-level AUC to within 0.002 without sorting the scores."""
    return metrics.approximate_auc(
        _read_labelled_reading_scores(spark, folder), ROW_SCORE
    )


def random_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a random score to each trip and compute the resulting baseline AUC."""
    predictions = metrics.random_predictions(read_table(spark, folder, "readings"))
    labelled = checkpoint(
        label_trips(predictions, read_table(spark, folder, "trip_labels"), "left")
    )
    return metrics.with_measure(
        labelled.select(TRIP_ID, LABEL, PREDICTION), "auc", metrics.auc(labelled)
    )


def top_scored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five highest-scoring readings of each trip, with their time and speed."""
    scores = read_table(spark, folder, "outside_reading_scores")
    return top_scores.top_moments(scores, read_table(spark, folder, "readings"))


def top_scores_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's five highest reading scores in wide format."""
    return top_scores.top_scores_wide(
        read_table(spark, folder, "outside_reading_scores")
    )


def unsafe_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each trip's runs of consecutive readings that the external scores classify as unsafe."""
    scores = read_table(spark, folder, "outside_reading_scores")
    return episodes.find_unsafe_episodes(read_table(spark, folder, "readings"), scores)
