"""Phone sensor geometry: vector magnitudes, tilt angles and bearing changes."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.functions.numeric import (
    ColumnOrName,
    as_column,
    safe_divide,
    fill_zero,
    nan_to_null,
)

# Saved models expect tilt angles scaled to [-180, 180], which is twice their value in degrees.
TILT_UNITS_PER_RADIAN = 360 / math.pi

# Correction in degrees applied to bearing changes outside [-180, 180]. Saved models expect "half_turn"
# (10 to 340 gives 150); "shortest" is the true signed turn (10 to 340 gives -30).
BEARING_WRAP_MODES = {"half_turn": 180.0, "shortest": 360.0}


def magnitude(*axes: ColumnOrName) -> Column:
    """Return the Euclidean norm of a vector, or null if any component is null."""
    first_square, *other_squares = (as_column(axis) * as_column(axis) for axis in axes)
    return F.sqrt(sum(other_squares, first_square))


def residual(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Subtract a baseline (bias, gravity or previous value) from a signal, converting NaN to null."""
    return nan_to_null(as_column(value) - as_column(baseline))


def orientation(
    x: ColumnOrName, y: ColumnOrName, z: ColumnOrName
) -> tuple[Column, ...]:
    """Compute the phone's tilt angles theta, psi and phi from the gravity component on each axis."""
    slopes = (
        safe_divide(x, magnitude(y, z)),
        safe_divide(y, magnitude(x, z)),
        safe_divide(magnitude(x, y), z),
    )
    return tuple(F.atan(slope) * TILT_UNITS_PER_RADIAN for slope in slopes)


def wrap_bearing(delta: ColumnOrName, wrap: str = "half_turn") -> Column:
    """Wrap a bearing difference into [-180, 180] using one of `BEARING_WRAP_MODES`."""
    if wrap not in BEARING_WRAP_MODES:
        raise ValueError(
            f"unknown bearing wrap {wrap!r}; choose from {', '.join(BEARING_WRAP_MODES)}"
        )
    delta = as_column(delta)
    return F.when(
        F.abs(delta) > 180, delta - F.signum(delta) * BEARING_WRAP_MODES[wrap]
    ).otherwise(delta)


def turn_angle(delta: ColumnOrName) -> Column:
    """Return the smallest angle, in [0, 180], between two bearings that differ by `delta`."""
    angle = F.abs(delta) % 360
    return nan_to_null(F.least(angle, 360 - angle))


def rate_per_second(delta: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the rate of change: infinite for a nonzero change in zero seconds, and 0 if undefined."""
    return fill_zero(safe_divide(delta, seconds))
