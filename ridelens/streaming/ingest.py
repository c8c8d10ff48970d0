"""Streaming ingestion of feature files as they land in a folder."""

import glob
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.ranking import with_rank
from ridelens.sources.csv_files import CsvFiles
from ridelens.sources.delivery import LandingZone
from ridelens.sources.listing import FILE_PATH, FILE_NO
from ridelens.sources.storage import Location, checkpoint
from ridelens.streaming.runner import StreamJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def ingest_files(
    files: CsvFiles, path: str, files_per_batch: int | None = None
) -> StreamJob:
    """Build a job that appends each new file to the `LandingZone` at `path` exactly once and returns its readings.

    Files must appear atomically, so write each one under a dot-prefixed name and then rename it.
    Spark's file source ignores names with a leading underscore, so those files are ingested separately
    at job start and after each micro-batch.
    """
    landing_zone, (folder, separator, pattern) = LandingZone(
        files.spark, path
    ), files.pattern.rpartition("/")
    if glob.escape(folder) != folder or files.file_limit is not None:
        raise ValueError(
            "a stream watches one whole folder, without wildcards in its path or a file limit"
        )

    def ingest_underscore_files() -> None:
        listed_df = files.find().filter(
            F.col(FILE_PATH).startswith(f"{folder}{separator}_")
        )
        if (
            not listed_df.isEmpty()
            and not (
                new_df := checkpoint(
                    listed_df.join(landing_zone.files(), FILE_PATH, "anti")
                )
            ).isEmpty()
        ):
            landing_zone.take_files(files, f"underscored {uuid.uuid4().hex}", new_df)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        landing_zone.take_files(
            files, tag, checkpoint(with_rank(batch_df, FILE_NO, FILE_PATH))
        )
        ingest_underscore_files()

    # By default, the file source skips files more than a week older than the newest one. Recursive lookup
    # disables partition discovery on subfolders. The stream selects only paths and sizes, never file contents.
    options = {
        "pathGlobFilter": pattern,
        "maxFileAge": "36500d",
        "recursiveFileLookup": "true",
    }
    options |= {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    source_folder = Location(files.spark, files.path) / folder
    stream_df = files.spark.readStream.load(
        source_folder.path, "binaryFile", _FILE_SCHEMA, **options
    )
    relative_path = F.substr(
        F.col("path"), F.lit(len(source_folder.qualified().rstrip("/")) + 2)
    )
    filtered_df = stream_df.filter(
        ~relative_path.contains("/") & ~relative_path.startswith("_")
    )
    metadata_df = filtered_df.select(
        F.concat(F.lit(folder + separator), relative_path).alias(FILE_PATH),
        F.col("length").alias("size"),
    )
    return StreamJob(
        metadata_df,
        path,
        process_batch,
        landing_zone.readings,
        prepare=ingest_underscore_files,
    )
