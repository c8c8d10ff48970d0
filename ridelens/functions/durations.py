"""Unit conversion and binning for trip durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.functions.numeric import ColumnOrName, as_column


def to_minutes(seconds: ColumnOrName) -> Column:
    """Convert seconds to fractional minutes."""
    return as_column(seconds) / 60


def trip_minute(seconds: ColumnOrName) -> Column:
    """Return elapsed trip time rounded down to whole minutes."""
    return F.floor(to_minutes(seconds))


def log_duration(seconds: ColumnOrName) -> Column:
    """Return the base-2 logarithm of a duration, or null if the duration is not positive."""
    return F.log2(seconds)


def duration_bin(seconds: ColumnOrName, width: int = 2) -> Column:
    """Return the left edge, in minutes, of a duration's right-closed bin, or null if the duration is not positive."""
    seconds = as_column(seconds)
    bin_index = F.greatest(F.ceil(seconds / (60 * width)) - 1, F.lit(0))
    return F.when(seconds > 0, (bin_index * width).cast("int"))


def logging_interval(duration: ColumnOrName, reading_count: ColumnOrName) -> Column:
    """Return the mean seconds per reading, or null if there are no readings."""
    return F.try_divide(duration, reading_count)
