"""Column names shared by all jobs, and validation of required input columns."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

TRIP_ID = "bookingid"
ROW_NO = "row_no"
LABEL = "label"
PREDICTION = "prediction"
ROW_SCORE = "row_prob"

ACCELERATION = ("acceleration_x", "acceleration_y", "acceleration_z")
GYRO = ("gyro_x", "gyro_y", "gyro_z")
SENSORS = ("accuracy", "bearing", *ACCELERATION, *GYRO, "second", "speed")
READING_COLUMNS = (TRIP_ID, *SENSORS)

SAFE, UNSAFE = 0, 1


class Dataset(NamedTuple):
    """Raw readings and their corresponding raw labels."""

    readings: DataFrame
    labels: DataFrame


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, input_name: str, names: Iterable[str]):
        super().__init__(
            f"missing required column(s) in {input_name}: {', '.join(names)}"
        )


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether `df` has the column, matching case-insensitively as Spark does."""
    return name.lower() in (column.lower() for column in df.columns)


def require_columns(df: DataFrame, names: Iterable[str], input_name: str) -> DataFrame:
    """Return `df` unchanged, or fail fast with `MissingColumnsError` if any column in `names` is missing."""
    missing = [name for name in names if not has_column(df, name)]
    if missing:
        raise MissingColumnsError(input_name, missing)
    return df
