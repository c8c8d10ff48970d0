"""Clean and order raw readings. Trip order is `second` ascending with nulls last, then input order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.motion import magnitude
from ridelens.functions.numeric import nan_to_null
from ridelens.operators.ranking import with_rank
from ridelens.operators.slicing import Slices
from ridelens.schema import (
    ACCELERATION,
    GYRO,
    READING_COLUMNS,
    ROW_NO,
    SENSORS,
    TRIP_ID,
    has_column,
    require_columns,
)

# The signals plotted in each panel of a trip chart.
CHART_PANELS = {
    "acceleration": (*ACCELERATION, "acceleration_magnitude"),
    "gyro": GYRO,
    "speed": ("speed", "accuracy"),
}


def clean_readings(readings: DataFrame) -> DataFrame:
    """Validate the required columns, cast sensor values to double and replace NaN with null. No rows are dropped."""
    require_columns(readings, READING_COLUMNS, "readings")
    return readings.withColumns(
        {name: nan_to_null(F.col(name).cast("double")) for name in SENSORS}
    )


def get_trip_order_columns(readings: DataFrame) -> tuple[str, ...]:
    """Return the columns that order the readings within a trip.

    Ties on `second` are broken by `row_no`, which may be of any sortable type. If that column is absent,
    the sensor values break ties, so results remain independent of the physical row order.
    """
    tiebreakers = (
        [ROW_NO]
        if has_column(readings, ROW_NO)
        else [name for name in SENSORS if name != "second"]
    )
    return ("second", *tiebreakers)


def slice_trips(readings: DataFrame, overlap: int = 0) -> tuple[DataFrame, Slices]:
    """Clean the readings and assign them to slices, supporting window frames of `overlap` rows on either side."""
    cleaned, slices = _plan_slices(readings, overlap)
    return slices.spread(cleaned), slices


def slice_trips_by_size(
    readings: DataFrame, overlap: int = 0
) -> list[tuple[DataFrame, Slices]]:
    """Like `slice_trips`, but return separate results for short trips and, if there are any, long (skewed) trips."""
    cleaned, slices = _plan_slices(readings, overlap)
    return slices.spread_apart(cleaned)


def clear_untimed_sequence(readings: DataFrame) -> DataFrame:
    """Set `sequence` to null where `second` is null. These rows sort last, so the numbering stays contiguous."""
    return readings.withColumn(
        "sequence", F.when(F.col("second").isNotNull(), F.col("sequence"))
    )


def number_readings(readings: DataFrame) -> DataFrame:
    """Add `sequence`, the 1-based row number of each timestamped reading within its trip."""
    rows, slices = slice_trips(readings)
    return clear_untimed_sequence(
        slices.finish(slices.annotate(rows, {}, position="sequence"))
    )


def sort_readings(readings: DataFrame) -> DataFrame:
    """Sort the readings by trip and time for output. No operator requires sorted input."""
    return clean_readings(readings).orderBy(TRIP_ID, *_ascending_sort_keys(readings))


def get_trip_readings(readings: DataFrame, booking_id: int | None) -> DataFrame:
    """Return one trip's readings in order, with row number `place`. The result is empty for an unknown trip."""
    return with_rank(
        clean_readings(readings).filter(F.col(TRIP_ID) == booking_id),
        "place",
        *_ascending_sort_keys(readings)
    )


def find_largest_trip_id(readings: DataFrame) -> int | None:
    """Return the id of the trip with the most readings (the smallest id on a tie), or None for empty input."""
    largest_trip = (
        readings.groupBy(TRIP_ID).count().orderBy(F.desc("count"), TRIP_ID).first()
    )
    return largest_trip[0] if largest_trip else None


def get_first_readings(readings: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` readings of each trip, with row number `place`.

    Spark also applies the limit before the shuffle, so a long trip shuffles only `n` rows per input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(TRIP_ID).orderBy(*_ascending_sort_keys(readings))
    )
    return (
        clean_readings(readings)
        .withColumn("place", row_number)
        .filter(F.col("place") <= n)
    )


def get_last_readings(readings: DataFrame, n: int) -> DataFrame:
    """Return the last `n` readings of each trip, with their row number within the full trip as `place`."""
    rows, slices = slice_trips(readings)
    numbered = slices.finish(
        slices.annotate(rows, {"_size": F.count("*")}, position="place", tail=n)
    )
    return numbered.filter(F.col("place") > F.col("_size") - n).drop("_size")


def preview_readings(readings: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` rows of the table, sorted by trip and time."""
    return sort_readings(readings).limit(n)


def build_chart_series(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to long format for trip charts: one row per reading and `CHART_PANELS` signal, including nulls."""
    signals = clean_readings(readings).withColumn(
        "acceleration_magnitude", magnitude(*ACCELERATION)
    )
    id_cols = [
        *([ROW_NO] if has_column(readings, ROW_NO) else []),
        TRIP_ID,
        *keep,
        "second",
    ]
    unpivoted = signals.unpivot(
        id_cols,
        [name for names in CHART_PANELS.values() for name in names],
        "series",
        "value",
    )
    panel = F.coalesce(
        *(
            F.when(F.col("series").isin(*names), title)
            for title, names in CHART_PANELS.items()
        )
    )
    return unpivoted.select(*id_cols, panel.alias("panel"), "series", "value")


def _plan_slices(readings: DataFrame, overlap: int) -> tuple[DataFrame, Slices]:
    cleaned = clean_readings(readings)
    return cleaned, Slices.plan(
        cleaned, [TRIP_ID], get_trip_order_columns(cleaned), overlap
    )


def _ascending_sort_keys(readings: DataFrame) -> list[Column]:
    return [F.asc_nulls_last(name) for name in get_trip_order_columns(readings)]
