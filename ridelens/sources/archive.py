"""Unpack input delivered as a table of files (`file_path`, `file_text`) into a folder."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.numeric import total
from ridelens.sources.listing import get_filesystem, resolve_folder_uri

# Replace empty and relative path segments with hidden names to prevent path traversal.
_PATH_SEGMENT_REPLACEMENTS = {"": ".empty", ".": ".dot", "..": ".dots"}


def unpack_files(files_df: DataFrame, folder: str) -> int:
    """Write each row as a file under `folder`, from the executors, and return the number of files.

    File names are preserved, but paths are sanitized so they cannot escape the folder. Writes are
    idempotent, so tasks can safely be retried after an executor failure.
    """
    root_uri = resolve_folder_uri(files_df.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = get_filesystem(root_uri)
        created_folders = set()
        for batch in batches:
            for path, text in zip(batch["file_path"].to_pylist(), batch["file_text"]):
                target = base_path + "/".join(
                    _PATH_SEGMENT_REPLACEMENTS.get(segment, segment)
                    for segment in path.split("/")
                )
                parent = target.rpartition("/")[0]
                if parent not in created_folders:
                    fs.create_dir(parent)
                    created_folders.add(parent)
                with fs.open_output_stream(target, compression=None) as stream:
                    stream.write(text.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    contents_df = files_df.select(
        "file_path", F.coalesce("file_text", F.lit("")).alias("file_text")
    )
    return (
        contents_df.mapInArrow(write_files, "files bigint")
        .agg(total("files"))
        .first()[0]
    )
