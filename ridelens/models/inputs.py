"""Build model inputs from readings and feature columns."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.numeric import finite_or_null, finite_or_zero
from ridelens.operators.enrich import add_numbered_signals_by_trip_size
from ridelens.operators.features import aggregate_trips, trip_features
from ridelens.operators.ranking import is_among_smallest
from ridelens.operators.sequences import SEQUENCE_LENGTH, collect_last_steps
from ridelens.schema import TRIP_ID
from ridelens.session import get_shuffle_partitions

log = logging.getLogger(__name__)

VECTOR = "_vector"
STEPS = "steps"

# How to handle a trip with a null or infinite feature: treat the value as 0, drop the trip, or raise an error.
INVALID_POLICIES = ("zero", "skip", "error")


def build_trip_inputs(
    readings: DataFrame, features: bool = True, steps: bool = True
) -> DataFrame:
    """Return one row per trip with `reading_rows` and its features, its `STEPS` or both, from the same shuffle.

    `STEPS` holds the channel values of the trip's last readings, flattened in step order and unpadded.
    They are larger than the raw readings, so a short trip's steps are assembled in the task that computes them.
    """
    if not steps:
        return trip_features(readings, F.count("*").alias("reading_rows"))
    aggregates = F.max("trip_rows").alias("reading_rows"), F.flatten(
        collect_last_steps()
    ).alias(STEPS)
    if features:
        trip_dfs = [
            aggregate_trips(df, *aggregates)
            for df in add_numbered_signals_by_trip_size(readings)
        ]
    else:
        trip_dfs = [
            df.groupBy(TRIP_ID).agg(*aggregates)
            for df in add_numbered_signals_by_trip_size(readings, SEQUENCE_LENGTH)
        ]
    return reduce(DataFrame.unionByName, trip_dfs)


def feature_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, replacing null and infinite values with 0."""
    return F.array(*map(finite_or_zero, columns))


def feature_vector(columns: Sequence[str]) -> Column:
    """Return `feature_array` as a Spark ML vector. The size metadata saves each estimator a job to infer it."""
    return array_to_vector(feature_array(columns)).alias(
        VECTOR, metadata={"ml_attr": {"num_attrs": len(columns)}}
    )


def handle_invalid(trips: DataFrame, columns: Sequence[str], policy: str) -> DataFrame:
    """Apply one of the `INVALID_POLICIES` to trips with null or infinite values in `columns`."""
    if policy not in INVALID_POLICIES:
        raise ValueError(
            f"unknown policy {policy!r}; choose from {', '.join(INVALID_POLICIES)}"
        )
    if policy == "zero":
        return trips
    is_valid = F.forall(
        F.array(*columns), lambda value: finite_or_null(value).isNotNull()
    )
    error_expr = F.raise_error(
        F.format_string("trip %d has a null or infinite feature", TRIP_ID)
    )
    return trips.filter(
        is_valid if policy == "skip" else F.when(is_valid, True).otherwise(error_expr)
    )


def sample_training_rows(
    labelled_df: DataFrame, key: str, max_rows: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the training rows and their count, downsampled to at most `max_rows` by a hash of the unique `key`."""
    count = labelled_df.count()
    if count <= max_rows:
        return labelled_df, count
    log.info(
        "learning from %d of %d labelled rows; raise max_train_rows to use more",
        max_rows,
        count,
    )
    return (
        labelled_df.filter(
            is_among_smallest(
                labelled_df, F.xxhash64(F.lit(f"fit:{seed}"), key), lambda _: max_rows
            )
        ),
        max_rows,
    )


def repartition_deterministically(
    df: DataFrame, key: str, num_tasks: int | None, suggested_tasks: int
) -> DataFrame:
    """Repartition and sort by `key`, so that a seeded fit does not depend on the input's storage layout.

    `num_tasks` defaults to `suggested_tasks`, capped at the session's number of shuffle partitions.
    """
    num_tasks = num_tasks or max(1, min(suggested_tasks, get_shuffle_partitions(df)))
    return df.repartition(num_tasks, key).sortWithinPartitions(key)
