"""Queries over input CSV folders and exported prediction files."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.jobs.drift import check_drift
from ridelens.operators.labels import summarize_labels, resolve_predictions
from ridelens.operators.ranking import with_rank
from ridelens.schema import PREDICTION, READING_COLUMNS, ROW_NO, TRIP_ID
from ridelens.session import run_concurrently
from ridelens.sources.archive import unpack_files
from ridelens.sources.delivery import FEATURES, LABELS, DataFolder, LandingZone
from ridelens.sources.listing import FILE_PATH
from ridelens.sources.predictions import read_predictions, write_predictions
from ridelens.sources.storage import create_scratch_folder
from ridelens.sources.tables import read_table

# Glob patterns for the default layout, daily folders, nested subfolders, and half of the numbered shards.
PATH_PATTERNS = (
    "features/*.csv",
    "*/features/*.csv",
    "features/*/*.csv",
    "f*/shard-?????[0-4]-*.csv",
)


def materialize_data_folder(
    spark: SparkSession, folder: str, *subfolders: str
) -> DataFolder:
    """Unpack the given subfolders of the `data_files` table into files."""
    return DataFolder.unpacked(read_table(spark, folder, "data_files"), subfolders)


def summarize_trip_coverage(readings: DataFrame) -> DataFrame:
    """Return the reading count, source file count and time range of each trip."""
    time_range_aggs = F.min("second_min").alias("second_min"), F.max(
        "second_max"
    ).alias("second_max")
    with_bounds_df = readings.withColumns(
        {"second_min": F.col("second"), "second_max": F.col("second")}
    )
    per_file_df = with_bounds_df.groupBy(TRIP_ID, FILE_PATH).agg(
        F.count("*").alias("rows"), *time_range_aggs
    )
    return per_file_df.groupBy(TRIP_ID).agg(
        F.sum("rows").alias("reading_rows"),
        F.count("*").alias("files"),
        *time_range_aggs
    )


def _load_landing_zone(data_folder: DataFolder) -> LandingZone:
    landing_zone = LandingZone(
        data_folder.spark, create_scratch_folder(data_folder.spark)
    )
    landing_zone.take_files(data_folder.feature_files(), "delivery")
    return landing_zone


def feature_folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all feature files into a typed DataFrame, quarantining malformed lines."""
    return (
        _load_landing_zone(materialize_data_folder(spark, folder, FEATURES))
        .readings()
        .select(FILE_PATH, *READING_COLUMNS)
    )


def feature_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined lines so they can be reported to the data provider."""
    return _load_landing_zone(
        materialize_data_folder(spark, folder, FEATURES)
    ).bad_lines()


def feature_glob_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the input files matching each glob in `PATH_PATTERNS`, quarantining malformed lines."""
    root = create_scratch_folder(spark)
    unpack_files(read_table(spark, folder, "data_files"), root)

    def scan_pattern(pattern: str) -> DataFrame:
        readings = _load_landing_zone(
            DataFolder(spark, root, feature_pattern=pattern)
        ).readings()
        return readings.select(
            F.lit(pattern).alias("pattern"), FILE_PATH, *READING_COLUMNS
        )

    return reduce(DataFrame.union, run_concurrently(spark, scan_pattern, PATH_PATTERNS))


def feature_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-feature drift between the input folder's trips and the training trips."""
    return check_drift(spark, folder, materialize_data_folder(spark, folder, FEATURES))


def feature_folder_first_files(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the trips in the first two feature files, which may hold only part of each trip."""
    first_files = replace(
        materialize_data_folder(spark, folder, FEATURES), file_limit=2
    ).feature_files()
    return summarize_trip_coverage(first_files.read()).drop("files")


def feature_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each feature file against the readings schema."""
    return materialize_data_folder(spark, folder, FEATURES).feature_files().audit()


def label_folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all label files and deduplicate to one label per trip."""
    return summarize_labels(
        materialize_data_folder(spark, folder, LABELS).labels(all_columns=False)
    ).drop("conflicting")


def prediction_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the external scores as sorted CSV and read them back with line numbers."""
    path = create_scratch_folder(spark)
    write_predictions(
        resolve_predictions(read_table(spark, folder, "outside_scores")), path
    )
    return with_rank(read_predictions(spark, path), "line_no", ROW_NO).select(
        TRIP_ID, PREDICTION, "line_no"
    )
