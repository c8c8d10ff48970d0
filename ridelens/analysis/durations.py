"""Trip duration and logging rate by label. Inputs must have the columns produced by `compute_trip_timings`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.durations import duration_bin, log_duration
from ridelens.operators.metrics import auc_table
from ridelens.schema import LABEL, SAFE, TRIP_ID, UNSAFE

# Upper bounds of the chart ranges for trip duration, logging interval and binned duration.
MAX_CHART_DURATION_SECONDS = 7200
MAX_CHART_INTERVAL_SECONDS = 40
MAX_BINNED_MINUTES = 40


def filter_cohort(
    trips: DataFrame, column: str, upper_bound: float, label: int | None = None
) -> DataFrame:
    """Return trips whose `column` is strictly below `upper_bound`, optionally filtered by `label`."""
    filtered_df = trips.filter(F.col(column) < upper_bound)
    return filtered_df if label is None else filtered_df.filter(F.col(LABEL) == label)


def log_durations(
    trips: DataFrame, upper_bound: float = MAX_CHART_DURATION_SECONDS
) -> DataFrame:
    """Return the base-2 logarithm of each labelled trip's duration as `value`."""
    return filter_cohort(trips, "second_max", upper_bound).select(
        TRIP_ID, LABEL, log_duration("second_max").alias("value")
    )


def logging_intervals(
    trips: DataFrame, upper_bound: float = MAX_CHART_INTERVAL_SECONDS
) -> DataFrame:
    """Return each labelled trip's mean seconds per reading as `value`."""
    interval_col = "second_sequence_ratio"
    return filter_cohort(trips, interval_col, upper_bound).select(
        TRIP_ID, LABEL, F.col(interval_col).alias("value")
    )


def label_share_by_duration(
    trips: DataFrame, width: int = 2, limit: int = MAX_BINNED_MINUTES
) -> DataFrame:
    """Compute counts and proportions of safe and unsafe trips under `limit` minutes, in `width`-minute bins."""
    in_range_df = filter_cohort(trips, "second_max", 60 * limit).filter(
        F.col("second_max") > 0
    )
    safe_count = F.count_if(F.col(LABEL) == SAFE)
    unsafe_count = F.count_if(F.col(LABEL) == UNSAFE)
    return in_range_df.groupBy(
        duration_bin("second_max", width).alias("bin_minute")
    ).agg(
        safe_count.alias("safe_trips"),
        unsafe_count.alias("unsafe_trips"),
        F.try_divide(safe_count, safe_count + unsafe_count).alias("safe_share"),
        F.try_divide(unsafe_count, safe_count + unsafe_count).alias("unsafe_share"),
    )


def auc_by_duration(
    scored_trips: DataFrame, width: int = 2, limit: int = MAX_BINNED_MINUTES
) -> DataFrame:
    """Compute AUC per duration bin. Trips of `limit` minutes or longer go into a single overflow bin."""
    duration = F.col("second_max")
    bin_minute = F.when(duration >= 60 * limit, limit).otherwise(
        duration_bin(duration, width)
    )
    return auc_table(
        scored_trips.filter(duration > 0).withColumn("bin_minute", bin_minute),
        by=["bin_minute"],
    )
