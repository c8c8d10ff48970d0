"""Load an input data folder containing `features/*.csv` and `labels/*.csv`, or the equivalent Parquet tables."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.schema import (
    LABEL,
    READING_COLUMNS,
    ROW_NO,
    SENSORS,
    TRIP_ID,
    Dataset,
    MissingColumnsError,
)
from ridelens.sources.archive import unpack_files
from ridelens.sources.csv_files import BAD_LINE, CsvFiles, select_valid_rows
from ridelens.sources.listing import FILE_PATH, FILE_NO
from ridelens.sources.storage import Location, create_scratch_folder, stage
from ridelens.sources.tables import read_table
from ridelens.sources.versions import VERSION, AppendTable

log = logging.getLogger(__name__)

FEATURES = "features"
LABELS = "labels"
LANDED = "landed"


def load_files(source: CsvFiles, all_columns: bool = True) -> DataFrame:
    """Load the valid CSV rows, staging them as Parquet because jobs scan their input multiple times.

    Malformed lines are skipped and their count is logged as a warning. A column missing from every file
    raises `MissingColumnsError` if `all_columns` is true, and logs a warning otherwise.
    """
    observation = Observation()
    count_exprs = (
        F.count(name).alias(name) for name in (BAD_LINE, TRIP_ID, *source.columns)
    )
    valid_df = stage(
        select_valid_rows(source.scan().observe(observation, *count_exprs)).drop(
            FILE_PATH
        )
    )
    non_null_counts = dict(observation.get)
    if malformed_count := non_null_counts.pop(BAD_LINE):
        log.warning("skipped %d bad line(s) in %s", malformed_count, source.path)
    if not all(non_null_counts.values()) and (missing := source.missing_columns()):
        if all_columns:
            raise MissingColumnsError(source.path, missing)
        log.warning(
            "no file in %s has the column(s) %s", source.path, ", ".join(missing)
        )
    return valid_df


def union_shards(*shards: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), shards
    )


@dataclass(frozen=True)
class DataFolder:
    """Input folder for the train, predict and report jobs. CSV subfolders take precedence when present.

    The glob patterns select other CSV files under `path` instead, such as `*/features/*.csv` for daily folders.
    `file_limit` reads only the first N feature files, for a quick preview.
    """

    spark: SparkSession
    path: str
    feature_pattern: str | None = None
    label_pattern: str | None = None
    file_limit: int | None = None

    @classmethod
    def of(cls, spark: SparkSession, folder: "str | DataFolder") -> "DataFolder":
        """Create a `DataFolder` from a path, or return an existing one unchanged."""
        return cls(spark, folder) if isinstance(folder, str) else folder

    @classmethod
    def unpacked(
        cls, files_df: DataFrame, subfolders: tuple[str, ...] = (FEATURES, LABELS)
    ) -> "DataFolder":
        """Unpack the given subfolders from a table of files into a scratch folder."""
        folder = Location(
            files_df.sparkSession, create_scratch_folder(files_df.sparkSession)
        )
        for subfolder in subfolders:
            (folder / subfolder).make_folder()
        unpack_files(
            files_df.filter(
                F.substring_index(FILE_PATH, "/", 1).isin(*subfolders)
                & F.col(FILE_PATH).contains("/")
            ),
            folder.path,
        )
        return cls(files_df.sparkSession, folder.path)

    def feature_files(self) -> CsvFiles:
        """Return the CSV source for readings."""
        return CsvFiles(
            self.spark,
            self.path,
            SENSORS,
            self.file_limit,
            self.feature_pattern or f"{FEATURES}/*.csv",
        )

    def label_files(self) -> CsvFiles:
        """Return the CSV source for labels."""
        return CsvFiles(
            self.spark,
            self.path,
            [LABEL],
            pattern=self.label_pattern or f"{LABELS}/*.csv",
        )

    def readings(self, all_columns: bool = True) -> DataFrame:
        """Load raw readings from CSV files, falling back to a `LandingZone` at this path, then the Parquet table."""
        if self.feature_pattern or self._has(FEATURES):
            return load_files(self.feature_files(), all_columns)
        if self.file_limit is not None:
            raise ValueError(
                f"a file limit needs CSV files, and {self.path} has no {FEATURES} folder"
            )
        if self._has(LANDED):
            return LandingZone(self.spark, self.path).readings()
        return read_table(self.spark, self.path, "readings")

    def labels(self, all_columns: bool = True) -> DataFrame:
        """Load raw labels from CSV files, falling back to the Parquet table."""
        if self.label_pattern or self._has(LABELS):
            return load_files(self.label_files(), all_columns).select(TRIP_ID, LABEL)
        return read_table(self.spark, self.path, "trip_labels")

    def dataset(self) -> Dataset:
        """Load the readings and labels as a `Dataset`."""
        return Dataset(self.readings(), self.labels())

    def _has(self, subfolder: str) -> bool:
        return (Location(self.spark, self.path) / subfolder).exists()


class LandingZone:
    """Append-only table of ingested feature files, partitioned into valid rows, malformed lines and file paths."""

    _SCHEMA = ", ".join(
        [
            f"{FILE_PATH} string",
            f"{ROW_NO} struct<{FILE_NO}: bigint, place: bigint>",
            f"{TRIP_ID} bigint",
        ]
        + [f"{name} double" for name in SENSORS]
        + [f"{BAD_LINE} string", f"{VERSION} int"]
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, f"{path}/{LANDED}", partition="kind")

    def take_files(
        self, source: CsvFiles, tag: str, files_df: DataFrame | None = None
    ) -> int:
        """Ingest `files_df` (default: all files of `source`) in one pass and return the file count. Idempotent per tag."""
        files_df = source.files if files_df is None else files_df
        parsed_df = source.scan(files_df).withColumn(
            "kind", F.when(F.isnull(BAD_LINE), "good").otherwise("bad")
        )
        self._table.append(
            union_shards(
                parsed_df, files_df.select(FILE_PATH, F.lit("file").alias("kind"))
            ),
            tag,
        )
        file_count = files_df.count()
        log.info(
            "read %d file(s) matching %s in %s", file_count, source.pattern, source.path
        )
        return file_count

    def readings(self) -> DataFrame:
        """Return all valid rows ingested so far. `row_no` sorts them by batch, file and line."""
        return self._part("good").select(
            FILE_PATH, F.struct(VERSION, f"{ROW_NO}.*").alias(ROW_NO), *READING_COLUMNS
        )

    def bad_lines(self) -> DataFrame:
        """Return the file path and raw text of all quarantined lines."""
        return self._part("bad").select(FILE_PATH, BAD_LINE)

    def files(self) -> DataFrame:
        """Return the paths of all files ingested so far."""
        return self._part("file").select(FILE_PATH)

    def _part(self, kind: str) -> DataFrame:
        return self._table.scan_partition(kind, StructType.fromDDL(self._SCHEMA))
