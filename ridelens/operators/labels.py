"""Validate and deduplicate trip labels. Only 0 and 1 are valid, and conflicts resolve to unsafe."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.numeric import nan_to_null, total
from ridelens.schema import LABEL, PREDICTION, SAFE, TRIP_ID, UNSAFE, require_columns


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the rows with a non-null trip id and a valid label."""
    require_columns(labels, (TRIP_ID, LABEL), "labels")
    valid_labels = labels.filter(
        F.col(TRIP_ID).isNotNull() & F.col(LABEL).isin(SAFE, UNSAFE)
    )
    return valid_labels.select(TRIP_ID, F.col(LABEL).cast("int"))


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one label per trip. A trip is unsafe if any of its rows is labelled unsafe."""
    return filter_valid_labels(labels).groupBy(TRIP_ID).agg(F.max(LABEL).alias(LABEL))


def summarize_labels(labels: DataFrame) -> DataFrame:
    """Like `resolve_labels`, but add the valid label count and a conflict flag. Supports streaming input."""
    return (
        filter_valid_labels(labels)
        .groupBy(TRIP_ID)
        .agg(
            F.max(LABEL).alias(LABEL),
            F.count("*").alias("label_rows"),
            (F.min(LABEL) != F.max(LABEL)).alias("conflicting"),
        )
    )


def count_and_resolve_labels(labels: DataFrame) -> DataFrame:
    """Return the raw row count (`label_rows`) and resolved label, if any, for each trip id, including null."""
    resolved_label = F.max(
        F.when(F.col(LABEL).isin(SAFE, UNSAFE), F.col(LABEL).cast("int"))
    )
    return labels.groupBy(TRIP_ID).agg(
        F.count("*").alias("label_rows"), resolved_label.alias(LABEL)
    )


def resolve_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate to the highest prediction per trip, or null if all are null or NaN."""
    require_columns(predictions, (TRIP_ID, PREDICTION), "predictions")
    return predictions.groupBy(TRIP_ID).agg(
        F.max(nan_to_null(PREDICTION)).alias(PREDICTION)
    )


def _count_label_rows(labels: DataFrame) -> DataFrame:
    return labels.groupBy(TRIP_ID).agg(
        F.count("*").alias("label_rows"),
        F.count_if(F.col(LABEL) == SAFE).alias("safe_rows"),
        F.count_if(F.col(LABEL) == UNSAFE).alias("unsafe_rows"),
    )


def find_duplicate_labels(labels: DataFrame) -> DataFrame:
    """Return the trips with more than one label row, flagging those whose labels conflict."""
    duplicates = _count_label_rows(labels).filter(
        F.col(TRIP_ID).isNotNull() & (F.col("label_rows") > 1)
    )
    return duplicates.withColumn("conflicting", F.least("safe_rows", "unsafe_rows") > 0)


def compute_label_balance(labels: DataFrame) -> DataFrame:
    """Return each class's raw row count, and its trip count and share after resolving conflicts."""
    has_trip_id = F.col(TRIP_ID).isNotNull()
    is_unsafe = F.col("unsafe_rows") > 0
    safe_trips = F.count_if(has_trip_id & ~is_unsafe & (F.col("safe_rows") > 0))
    unsafe_trips = F.count_if(has_trip_id & is_unsafe)
    class_stats = [
        F.struct(
            F.lit(label).alias(LABEL),
            total(row_count_col).alias("label_rows"),
            trip_count.alias("trips"),
            F.try_divide(trip_count, safe_trips + unsafe_trips).alias("trip_share"),
        )
        for label, row_count_col, trip_count in (
            (SAFE, "safe_rows", safe_trips),
            (UNSAFE, "unsafe_rows", unsafe_trips),
        )
    ]
    return (
        _count_label_rows(labels)
        .agg(F.array(*class_stats).alias("lines"))
        .select(F.inline("lines"))
    )
