"""Per-trip aggregates: features for the random forests, and wider profiles for analysis."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.durations import logging_interval
from ridelens.functions.numeric import mean, nan_to_null, spread
from ridelens.operators.enrich import GRAVITY_DIFF, GYRO_FILTERED, add_reading_signals
from ridelens.schema import ACCELERATION, TRIP_ID

# Signals whose per-trip maximum or standard deviation is a feature, in model input order.
# Maxima are signed, so hard braking does not show in speed_dps_max.
MAX_SIGNALS = (
    "gyro_filtered_magnitude",
    "acceleration_magnitude",
    "speed",
    "bearing_dps",
    "speed_dps",
    "accuracy_sum",
    "second",
    "sequence",
    *GRAVITY_DIFF,
    "acceleration_gravity_diff_magnitude",
    *GYRO_FILTERED,
)
STD_SIGNALS = ("gyro_filtered_magnitude", "acceleration_gravity_diff_magnitude")
TRIP_FEATURES = (
    *(f"{signal}_max" for signal in MAX_SIGNALS),
    *(f"{signal}_std" for signal in STD_SIGNALS),
    "second_sequence_ratio",
)

# Signals and statistics that make up a trip's profile.
PROFILE_SIGNALS = (
    "gyro_filtered_magnitude",
    "acceleration_magnitude",
    "speed",
    "bearing_dps",
    "speed_dps",
    "second_diff",
    "second",
    "accuracy_sum",
    *ACCELERATION,
    *GRAVITY_DIFF,
    "acceleration_gravity_diff_magnitude",
    *GYRO_FILTERED,
)
PROFILE_STATS = {"mean": mean, "max": F.max, "std": spread}


def _timing_aggregates() -> dict[str, Column]:
    """Return the timing aggregates. No sort is needed: the max `sequence` is the count of timestamped readings."""
    second = nan_to_null("second")
    duration = F.max(second)
    timed_count = F.count(second)
    return {
        "second_max": duration,
        "sequence_max": F.when(timed_count > 0, timed_count),
        "second_sequence_ratio": logging_interval(duration, timed_count),
    }


def aggregate_trips(enriched_df: DataFrame, *more: Column) -> DataFrame:
    """Aggregate enriched readings to one row per trip with the 18 `TRIP_FEATURES` and any aggregates in `more`."""
    maxima = {f"{signal}_max": F.max(signal) for signal in MAX_SIGNALS}
    stddevs = {f"{signal}_std": spread(signal) for signal in STD_SIGNALS}
    aggregates = maxima | stddevs | _timing_aggregates()
    return enriched_df.groupBy(TRIP_ID).agg(
        *(aggregates[name].alias(name) for name in TRIP_FEATURES), *more
    )


def trip_features(readings: DataFrame, *more: Column) -> DataFrame:
    """Enrich raw readings and aggregate them with `aggregate_trips`."""
    return aggregate_trips(add_reading_signals(readings), *more)


def compute_trip_timings(readings: DataFrame) -> DataFrame:
    """Compute the three timing features and `reading_rows` in a single aggregation over two columns."""
    timings = (expr.alias(name) for name, expr in _timing_aggregates().items())
    return readings.groupBy(TRIP_ID).agg(F.count("*").alias("reading_rows"), *timings)


def compute_trip_profiles(readings: DataFrame) -> DataFrame:
    """Return one row per trip with a `<signal>_<stat>` column for all `PROFILE_SIGNALS` and `PROFILE_STATS`.

    The result also includes `sequence_max` and the logging interval, so it contains all `TRIP_FEATURES`.
    """
    profile = {
        f"{signal}_{name}": agg_fn(signal)
        for signal in PROFILE_SIGNALS
        for name, agg_fn in PROFILE_STATS.items()
    }
    aggregates = (
        expr.alias(name) for name, expr in (profile | _timing_aggregates()).items()
    )
    return add_reading_signals(readings).groupBy(TRIP_ID).agg(*aggregates)


def unpivot_profiles(profiles: DataFrame) -> DataFrame:
    """Unpivot the output of `compute_trip_profiles` to one row per trip and signal."""
    structs = [
        F.struct(
            F.lit(signal).alias("feature"),
            *(F.col(f"{signal}_{s}").alias(f"{s}_value") for s in PROFILE_STATS),
        )
        for signal in PROFILE_SIGNALS
    ]
    return profiles.select(TRIP_ID, F.inline(F.array(*structs)))


def unpivot_features(trips: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to one (`feature`, `value`) row per trip and feature, keeping missing values."""
    return trips.select(*(F.col(name).cast("double") for name in features)).unpivot(
        [], None, "feature", "value"
    )


def select_features(
    available: Sequence[str], selector: str | Sequence[str] | None = None
) -> list[str]:
    """Select feature names by list or regular expression, or all of them if `selector` is None.

    Patterns are unanchored: "ratio" also matches every "acceleration" column.
    """
    if selector is None:
        return list(available)
    selected = (
        [name for name in available if re.search(selector, name)]
        if isinstance(selector, str)
        else list(selector)
    )
    unknown = [name for name in selected if name not in available]
    if unknown:
        raise ValueError(f"unknown feature(s): {', '.join(unknown)}")
    if not selected:
        raise ValueError(f"no feature matches {selector!r}")
    return selected
