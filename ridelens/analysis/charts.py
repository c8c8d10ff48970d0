"""Histograms and density estimates for exploratory analysis of a training set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.analysis.distributions import BIN_COLUMNS, density, histogram
from ridelens.analysis.durations import log_durations, logging_intervals
from ridelens.operators.labels import resolve_predictions
from ridelens.schema import GYRO, LABEL, PREDICTION, ROW_NO, TRIP_ID, has_column


def duration_histogram(labelled_timings: DataFrame) -> DataFrame:
    """Compute a histogram of log trip duration for each label."""
    return histogram(log_durations(labelled_timings), "value", [LABEL]).select(
        LABEL, *BIN_COLUMNS
    )


def duration_density(labelled_timings: DataFrame) -> DataFrame:
    """Estimate the density of log trip duration for each label."""
    return density(log_durations(labelled_timings), "value", [LABEL])


def logging_interval_histogram(labelled_timings: DataFrame) -> DataFrame:
    """Compute a histogram of the logging interval, in seconds, for each label."""
    return histogram(logging_intervals(labelled_timings), "value", [LABEL]).select(
        LABEL, *BIN_COLUMNS
    )


def logging_interval_density(labelled_timings: DataFrame) -> DataFrame:
    """Estimate the density of the logging interval, in seconds, for each label."""
    return density(logging_intervals(labelled_timings), "value", [LABEL])


def trip_length_histogram(timings: DataFrame) -> DataFrame:
    """Compute a histogram of the number of timestamped readings per trip."""
    return histogram(timings, "sequence_max").select(*BIN_COLUMNS)


def score_histogram(predictions: DataFrame) -> DataFrame:
    """Compute a histogram of a model's trip scores."""
    return histogram(resolve_predictions(predictions), PREDICTION).select(*BIN_COLUMNS)


def gyro_histograms(readings: DataFrame) -> DataFrame:
    """Compute a histogram of raw gyroscope values per trip and axis, with their mean as `bias`."""
    bins = histogram(_explode_gyro_axes(readings), "value", [TRIP_ID, "axis_no"])
    return bins.select(TRIP_ID, _axis_name(), *BIN_COLUMNS, F.col("mean").alias("bias"))


def gyro_density(readings: DataFrame) -> DataFrame:
    """Estimate the density of each gyroscope axis across all trips."""
    return density(_explode_gyro_axes(readings), "value", ["axis_no"]).select(
        _axis_name(), "point_no", "x", "density"
    )


def _explode_gyro_axes(readings: DataFrame) -> DataFrame:
    keys = [ROW_NO, TRIP_ID] if has_column(readings, ROW_NO) else [TRIP_ID]
    return readings.select(
        *keys, F.posexplode(F.array(*GYRO)).alias("axis_no", "value")
    )


def _axis_name() -> Column:
    return F.lit(list(GYRO))[F.col("axis_no")].alias("axis")
