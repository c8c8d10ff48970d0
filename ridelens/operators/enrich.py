"""Calibrated signals for every reading: bias-corrected rotation, linear acceleration and rates of change.

Each operator keeps its input columns and shuffles the readings once. Window frames are row-based, not time-based.
The `enrich_*` operators also add a per-trip row number, `sequence`, unless called with `sequence=False`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ridelens.functions.motion import (
    magnitude,
    orientation,
    rate_per_second,
    residual,
    wrap_bearing,
)
from ridelens.functions.numeric import fill_zero, mean, nan_to_null
from ridelens.operators.readings import (
    clean_readings,
    slice_trips,
    slice_trips_by_size,
    clear_untimed_sequence,
)
from ridelens.operators.slicing import Slices
from ridelens.schema import ACCELERATION, GYRO, TRIP_ID, has_column

# Size, in readings, of the moving average that estimates gravity for model inputs.
MODEL_SMOOTHING_WINDOW = 5

GYRO_BIAS = tuple(f"{axis}_stable" for axis in GYRO)
GYRO_FILTERED = tuple(f"{axis}_filtered" for axis in GYRO)
GRAVITY = tuple(f"{axis}_gravity" for axis in ACCELERATION)
GRAVITY_DIFF = tuple(f"{axis}_gravity_diff" for axis in ACCELERATION)
ORIENTATION = ("orientation_theta", "orientation_psi", "orientation_phi")

# Trip-level standard deviation columns, mapped to their source columns.
GYRO_STD_SOURCES = {"gyro_filtered_std": "gyro_filtered_magnitude"}
ACCEL_STD_SOURCES = {
    "acceleration_std": "acceleration_magnitude",
    "acceleration_gravity_diff_std": "acceleration_gravity_diff_magnitude",
}

GYRO_COLUMNS = (
    *GYRO_BIAS,
    *GYRO_FILTERED,
    "gyro_filtered_magnitude",
    *GYRO_STD_SOURCES,
)
ACCEL_COLUMNS = (
    *GRAVITY,
    "acceleration_magnitude",
    *GRAVITY_DIFF,
    "acceleration_gravity_diff_magnitude",
    *ACCEL_STD_SOURCES,
    *ORIENTATION,
)
DIFF_COLUMNS = (
    "second_diff",
    "bearing_diff",
    "speed_diff",
    "bearing_dps",
    "speed_dps",
    "accuracy_sum",
)
DERIVED_COLUMNS = ("sequence", *GYRO_COLUMNS, *ACCEL_COLUMNS, *DIFF_COLUMNS)


def compute_gyro_bias(readings: DataFrame) -> DataFrame:
    """Return one row per trip with its gyroscope bias, estimated as the mean of each axis."""
    means = (mean(axis).alias(bias) for axis, bias in zip(GYRO, GYRO_BIAS))
    return clean_readings(readings).groupBy(TRIP_ID).agg(*means)


def enrich_gyro(
    readings: DataFrame, known_bias: DataFrame | None = None, sequence: bool = True
) -> DataFrame:
    """Add `GYRO_COLUMNS`: the trip's gyroscope bias and the bias-corrected rotation.

    Bias and filtered columns already present in the readings are reused. Non-null values in
    `known_bias`, an output of `compute_gyro_bias`, override the estimate.
    """
    df, slices = slice_trips(readings)
    df = _add_bias(df, slices)
    if known_bias is not None:
        df = slices.join(
            df, known_bias.select(TRIP_ID, F.struct(*GYRO_BIAS).alias("_known")), "left"
        )
        df = df.withColumns(
            {bias: F.coalesce(f"_known.{bias}", bias) for bias in GYRO_BIAS}
        ).drop("_known")
    return slices.finish(
        _add_trip_level_columns(
            _add_filtered_gyro(df), slices, GYRO_STD_SOURCES, sequence
        )
    )


def enrich_acceleration(
    readings: DataFrame, smoothing: int = 3, sequence: bool = True
) -> DataFrame:
    """Add `ACCEL_COLUMNS`: gravity (a centred mean of `smoothing` readings), linear acceleration and orientation."""
    df, slices = slice_trips(readings, overlap=_get_lookback_rows(smoothing))
    df = _add_motion(df.withColumns(_gravity(slices.window, smoothing)))
    return slices.finish(
        _add_trip_level_columns(df, slices, ACCEL_STD_SOURCES, sequence)
    )


def enrich_differences(
    readings: DataFrame, wrap: str = "half_turn", sequence: bool = True
) -> DataFrame:
    """Add `DIFF_COLUMNS`: differences from the previous reading and their rates per second."""
    df, slices = slice_trips(readings, overlap=1)
    df = _add_trip_level_columns(
        df.withColumns(_diff_exprs(slices.window)), slices, {}, sequence
    )
    return slices.finish(_add_rates(df, wrap))


def enrich(
    readings: DataFrame,
    smoothing: int = MODEL_SMOOTHING_WINDOW,
    wrap: str = "half_turn",
    per_trip: DataFrame | None = None,
) -> DataFrame:
    """Add all 28 `DERIVED_COLUMNS`.

    `per_trip`, a table with one row per trip such as resolved labels, is left-joined while the
    readings are still partitioned for the window functions, which avoids a second shuffle.
    """
    df, slices = slice_trips(readings, overlap=max(1, _get_lookback_rows(smoothing)))
    df = _add_signals(_add_bias(df, slices), slices, smoothing, wrap)
    df = _add_trip_level_columns(
        df, slices, GYRO_STD_SOURCES | ACCEL_STD_SOURCES, sequence=True
    )
    df = slices.finish(df if per_trip is None else slices.join(df, per_trip, "left"))
    return df.select(
        *(name for name in df.columns if name not in DERIVED_COLUMNS), *DERIVED_COLUMNS
    )


def add_reading_signals(readings: DataFrame) -> DataFrame:
    """Like `enrich`, but skip `sequence` and the trip-level standard deviations to save a pass over long trips."""
    df, slices = slice_trips(
        readings, overlap=_get_lookback_rows(MODEL_SMOOTHING_WINDOW)
    )
    return slices.finish(_add_signals(_add_bias(df, slices), slices))


def add_numbered_signals(readings: DataFrame, tail: int | None = None) -> DataFrame:
    """Like `add_reading_signals`, but also add the row number within the trip (`place`) and row count (`trip_rows`).

    With `tail`, readings before the last `tail` of a trip may be dropped. They still contribute to its bias.
    """
    return _add_numbered_signals(
        *slice_trips(readings, overlap=_get_lookback_rows(MODEL_SMOOTHING_WINDOW)), tail
    )


def add_numbered_signals_by_trip_size(
    readings: DataFrame, tail: int | None = None
) -> list[DataFrame]:
    """Return `add_numbered_signals` split by trip size. Grouping each part by trip reshuffles only the long trips."""
    return [
        _add_numbered_signals(*part, tail)
        for part in slice_trips_by_size(
            readings, overlap=_get_lookback_rows(MODEL_SMOOTHING_WINDOW)
        )
    ]


def _add_numbered_signals(df: DataFrame, slices: Slices, tail: int | None) -> DataFrame:
    df = slices.annotate(
        df, _bias_aggregates(df) | {"trip_rows": F.count("*")}, "place", tail
    )
    return slices.finish(_add_signals(df, slices))


def _add_signals(
    df: DataFrame,
    slices: Slices,
    smoothing: int = MODEL_SMOOTHING_WINDOW,
    wrap: str = "half_turn",
) -> DataFrame:
    df = df.withColumns(_gravity(slices.window, smoothing) | _diff_exprs(slices.window))
    return _add_rates(_add_motion(_add_filtered_gyro(slices.drop_copies(df))), wrap)


def _get_lookback_rows(smoothing: int) -> int:
    """Return the number of preceding rows in a centred frame; an even width has one more before than after."""
    if smoothing < 1:
        raise ValueError(f"smoothing must be at least 1, not {smoothing}")
    return smoothing // 2


def _gravity(window: WindowSpec, smoothing: int) -> dict[str, Column]:
    frame = window.rowsBetween(
        -_get_lookback_rows(smoothing), smoothing - 1 - _get_lookback_rows(smoothing)
    )
    return {
        gravity: nan_to_null(F.avg(axis).over(frame))
        for axis, gravity in zip(ACCELERATION, GRAVITY)
    }


def _diff_exprs(window: WindowSpec) -> dict[str, Column]:
    diffs = {
        f"{name}_diff": residual(name, F.lag(name).over(window))
        for name in ("second", "bearing", "speed")
    }
    accuracy = F.col("accuracy")
    prev_accuracy = F.lag("accuracy").over(window)
    return diffs | {
        "accuracy_sum": nan_to_null(
            F.coalesce(accuracy + prev_accuracy, accuracy, prev_accuracy)
        )
    }


def _bias_aggregates(df: DataFrame) -> dict[str, Column]:
    return {
        bias: F.avg(axis)
        for axis, bias in zip(GYRO, GYRO_BIAS)
        if not has_column(df, bias)
    }


def _add_bias(df: DataFrame, slices: Slices) -> DataFrame:
    return slices.annotate(df, _bias_aggregates(df))


def _add_trip_level_columns(
    df: DataFrame, slices: Slices, std_sources: Mapping[str, str], sequence: bool
) -> DataFrame:
    stddevs = {name: F.stddev_samp(signal) for name, signal in std_sources.items()}
    df = slices.annotate(df, stddevs, position="sequence" if sequence else None)
    df = df.withColumns({name: nan_to_null(name) for name in std_sources})
    return clear_untimed_sequence(df) if sequence else df


def _add_filtered_gyro(df: DataFrame) -> DataFrame:
    filtered = {
        name: nan_to_null(name) if has_column(df, name) else residual(axis, bias)
        for axis, bias, name in zip(GYRO, GYRO_BIAS, GYRO_FILTERED)
    }
    biases = {bias: nan_to_null(bias) for bias in GYRO_BIAS}
    return df.withColumns(biases | filtered).withColumn(
        "gyro_filtered_magnitude", magnitude(*GYRO_FILTERED)
    )


def _add_motion(df: DataFrame) -> DataFrame:
    linear_accel = {
        name: residual(axis, gravity)
        for axis, gravity, name in zip(ACCELERATION, GRAVITY, GRAVITY_DIFF)
    }
    magnitudes = {
        "acceleration_magnitude": magnitude(*ACCELERATION),
        "acceleration_gravity_diff_magnitude": magnitude(*GRAVITY_DIFF),
    }
    return df.withColumns(linear_accel).withColumns(
        magnitudes | dict(zip(ORIENTATION, orientation(*GRAVITY)))
    )


def _add_rates(df: DataFrame, wrap: str) -> DataFrame:
    """Add per-second rates. Null differences are filled with 0 only after dividing, to avoid infinite rates."""
    wrapped_df = df.withColumn("bearing_diff", wrap_bearing("bearing_diff", wrap))
    rates = {
        f"{name}_dps": rate_per_second(f"{name}_diff", "second_diff")
        for name in ("bearing", "speed")
    }
    filled_diffs = {
        name: fill_zero(name) for name in ("second_diff", "bearing_diff", "speed_diff")
    }
    return wrapped_df.withColumns(rates | filled_diffs)
