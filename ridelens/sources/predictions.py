"""Prediction files: CSV with the header `bookingID,prediction`, ascending by trip across all parts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.schema import LABEL, PREDICTION, ROW_NO, TRIP_ID, require_columns
from ridelens.sources.csv_files import CsvFiles
from ridelens.sources.delivery import load_files
from ridelens.sources.storage import checkpoint
from ridelens.sources.versions import KeyedTable, publish, get_published_folder

HEADER = ("bookingID", "prediction")


def write_predictions(predictions: DataFrame, path: str) -> str:
    """Publish one prediction per trip at `path`, replacing any previous output, and return the folder of the files."""
    return publish(
        predictions.sparkSession, path, partial(export_predictions, predictions)
    )


def export_predictions(predictions: DataFrame, folder: str) -> None:
    """Write one prediction per trip as CSV files directly into a new folder, for tools that expect a fixed path."""
    # Checkpoint first: a global sort scans its input twice, which would otherwise score every trip twice.
    checkpoint(predictions.select(TRIP_ID, PREDICTION)).orderBy(TRIP_ID).toDF(
        *HEADER
    ).write.csv(folder, header=True)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_predictions` output, a stored trip table, any other CSV file or folder, or a `.parquet` table.

    Rows read from CSV include a `row_no` that sorts them by file name and then by line.
    """
    table = KeyedTable(spark, f"{path}/table", [TRIP_ID])
    if table.live():
        return table.read()
    published_folder = get_published_folder(spark, path)
    return (
        _read_trip_column(spark, path, PREDICTION)
        if published_folder is None
        else read_exported_predictions(spark, published_folder)
    )


def read_exported_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read `export_predictions` output with Spark's built-in CSV reader, adding a `row_no` that preserves write order."""
    schema = f"{TRIP_ID} bigint, {PREDICTION} double"
    df = spark.read.csv(
        folder, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    line_id = F.monotonically_increasing_id().alias("line_id")
    return df.withColumn(
        ROW_NO, F.struct("_metadata.file_name", "_metadata.file_block_start", line_id)
    )


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read raw labels, including rows with a null trip id, from a CSV file, folder or glob, or a `.parquet` table."""
    return _read_trip_column(spark, path, LABEL).select(TRIP_ID, LABEL)


def _read_trip_column(spark: SparkSession, path: str, column: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return require_columns(spark.read.parquet(path), (TRIP_ID, column), path)
    return load_files(CsvFiles.at(spark, path, [column], optional_id=True))
