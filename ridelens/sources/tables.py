"""Readers for the input tables, each stored as `<name>.parquet` in a data folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelens.schema import (
    LABEL,
    PREDICTION,
    READING_COLUMNS,
    ROW_NO,
    ROW_SCORE,
    TRIP_ID,
    Dataset,
    require_columns,
)

REQUIRED_COLUMNS = {
    "readings": READING_COLUMNS,
    "late_readings": READING_COLUMNS,
    "second_late_readings": READING_COLUMNS,
    "trip_labels": (TRIP_ID, LABEL),
    "outside_scores": (TRIP_ID, PREDICTION),
    "outside_reading_scores": (ROW_NO, TRIP_ID, ROW_SCORE),
    "data_files": ("file_path", "file_text"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, raising an error if a required column is missing."""
    return require_columns(
        spark.read.parquet(f"{folder}/{name}.parquet"), REQUIRED_COLUMNS[name], name
    )


def read_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Load the readings and trip labels from a data folder."""
    return Dataset(
        read_table(spark, folder, "readings"), read_table(spark, folder, "trip_labels")
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as report lines. Scanning it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
