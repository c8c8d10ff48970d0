"""List files by glob pattern and read their lines, both on the executors.

Files are opened through PyArrow, which supports local disks, HDFS, S3, GCS and Azure. Spark's built-in file
sources skip names that start with an underscore, and cannot read the header when processing a file's later splits.
"""

import fnmatch
import io
import math
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.numeric import total
from ridelens.operators.ranking import with_rank
from ridelens.sources.storage import Location
from ridelens.sources.tables import create_literal_table

FILE_PATH = "file_path"
FILE_NO = "file_no"
CHUNK_BYTES = 1 << 20
# Estimated cost of opening a file, expressed as bytes read.
OPENING_BYTES = 1 << 17

_CHUNK_SCHEMA = {
    FILE_PATH: "string",
    FILE_NO: "bigint",
    "offset": "bigint",
    "header": "binary",
    "lines": "binary",
}
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|lz4)$"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a Spark folder path to a fully qualified URI that `get_filesystem` accepts."""
    return quote(
        re.sub("^s3[an]:", "s3:", Location(spark, folder).qualified()), safe=":/@"
    )


def get_filesystem(root_uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem for a URI from `resolve_folder_uri`, and the base path to prepend to relative paths."""
    fs, base_path = FileSystem.from_uri(root_uri)
    return fs, base_path.rstrip("/") + "/"


def find_files(spark: SparkSession, root_uri: str, pattern: str) -> DataFrame:
    """List matching files with their `file_path` relative to `root_uri`, `size`, and a `file_no` in path order.

    The supported wildcards are `*`, `?` and `[...]`. They never match a slash or the leading dot of a name.
    Folders at each level are listed in parallel.
    """
    # Only wildcard segments and the final segment need a listing; literal segments between them are appended as is.
    prefix, *segments = re.split(r"([^/]*[*?[][^/]*(?=/)|[^/]+$)", pattern)
    folders_df = create_literal_table(
        spark, [(prefix, 0)], f"{FILE_PATH} string, {FILE_NO} bigint"
    )
    for folder_pattern, literal_suffix in zip(segments[:-2:2], segments[1::2]):
        matched_df = _list_entries(
            folders_df, root_uri, folder_pattern, FileType.Directory
        )
        folders_df = with_rank(
            matched_df.select(
                F.concat(FILE_PATH, F.lit(literal_suffix)).alias(FILE_PATH)
            ),
            FILE_NO,
            FILE_PATH,
        )
    return _list_entries(folders_df, root_uri, segments[-2], FileType.File)


def read_chunks(
    files_df: DataFrame, root_uri: str, headers_only: bool = False
) -> DataFrame:
    """Read files as chunks of complete `lines`, each with its file's `header` and its byte `offset` in the file.

    `files_df` should be checkpointed. The header is the first non-empty line. Every file yields at least one
    row. Uncompressed files are read in splits of `spark.sql.files.maxPartitionBytes`.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = get_filesystem(root_uri)
        for path, file_no, start, end in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            opener = (
                fs.open_input_stream
                if re.search(_COMPRESSED_SUFFIX_PATTERN, path)
                else fs.open_input_file
            )
            with io.BufferedReader(opener(base_path + path)) as file:
                for chunk in _read_split(file, start, end):
                    yield pa.record_batch(
                        [[value] for value in (path, file_no, *chunk)],
                        names=list(_CHUNK_SCHEMA),
                    )

    spark = files_df.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    splittable_size = F.when(
        F.lit(headers_only) | F.col(FILE_PATH).rlike(_COMPRESSED_SUFFIX_PATTERN), 0
    ).otherwise(F.col("size"))
    cost_bytes, num_splits = files_df.agg(
        total(F.col("size") + OPENING_BYTES),
        total(F.ceil((splittable_size + 1) / split_bytes)),
    ).first()
    num_partitions = min(
        max(math.ceil(cost_bytes / split_bytes), spark.sparkContext.defaultParallelism),
        max(num_splits, 1),
    )
    start = F.explode(F.sequence(F.lit(0), splittable_size, F.lit(split_bytes)))
    next_start = F.col("start") + split_bytes
    end = (
        F.lit(0) if headers_only else F.when(next_start <= splittable_size, next_start)
    )
    splits_df = files_df.withColumn("start", start).select(
        FILE_PATH, FILE_NO, "start", end.alias("end")
    )
    return splits_df.repartition(num_partitions).mapInArrow(
        read_splits, ", ".join(map(" ".join, _CHUNK_SCHEMA.items()))
    )


def _list_entries(
    folders_df: DataFrame, root_uri: str, pattern: str, file_type: FileType
) -> DataFrame:
    """List the entries of `file_type` whose names match `pattern`, numbered by folder and then by name."""

    def matches(entry: FileInfo) -> bool:
        is_hidden = entry.base_name.startswith(".") and not pattern.startswith(".")
        return (
            entry.type == file_type
            and not is_hidden
            and fnmatch.fnmatchcase(entry.base_name, pattern)
        )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = get_filesystem(root_uri)
        for folder in (row for batch in batches for row in batch.to_pylist()):
            path = (base_path + folder[FILE_PATH]).rstrip("/") or "/"
            is_folder = fs.get_file_info(path).type == FileType.Directory
            entries = filter(
                matches, fs.get_file_info(FileSelector(path)) if is_folder else []
            )
            if sorted_entries := sorted(
                (folder[FILE_PATH] + entry.base_name, entry.size or 0)
                for entry in entries
            ):
                (paths, sizes), first_file_no = (
                    zip(*sorted_entries),
                    folder[FILE_NO] << 32,
                )
                yield pa.record_batch(
                    {
                        FILE_PATH: paths,
                        FILE_NO: range(
                            first_file_no, first_file_no + len(sorted_entries)
                        ),
                        "size": sizes,
                    }
                )

    return folders_df.mapInArrow(
        list_folders, f"{FILE_PATH} string, {FILE_NO} bigint, size bigint"
    )


def _read_split(
    file: io.BufferedReader, start: int, end: int | None
) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield `(offset, header, lines)` chunks for the data lines that begin in the byte range `[start, end)`."""
    header, offset = b"", 0
    while not header and (line := file.readline()):
        header = (
            line.removeprefix(b"" if offset else _BYTE_ORDER_MARK)
            .removesuffix(b"\n")
            .removesuffix(b"\r")
        )
        offset += len(line)
    if start > offset:
        offset = file.seek(start - 1) + len(file.readline())
    while True:
        bytes_to_read = (
            CHUNK_BYTES if end is None else max(0, min(CHUNK_BYTES, end - offset))
        )
        lines = file.read(bytes_to_read)
        if lines and not lines.endswith(b"\n"):
            lines += file.readline()
        yield offset, header, lines
        offset += len(lines)
        if len(lines) < CHUNK_BYTES:
            return
