"""File system utilities for any Hadoop-compatible storage, and scratch space that survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_setup_lock = threading.Lock()


@dataclass(frozen=True)
class Location:
    """A path on local disk, HDFS or an object store, used for directory listings and small marker files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if the path is not a folder."""
        fs, path = self._resolve()
        if not fs.isDirectory(path):
            return []
        # Concatenate the paths in the JVM, since a Py4J call costs far more than listing an entry.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
        _, *entries = apache.commons.lang3.ArrayUtils.toString(paths).split(
            self.qualified().rstrip("/") + "/"
        )
        return sorted(entry[:-1] for entry in entries)

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes of this folder, including subfolders."""
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        """Create the folder and any missing parents."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def create(self, content: bytes = b"") -> None:
        """Write a small file, failing if it already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        """Read the entire contents of a small file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


def configure_checkpoint_dir(spark: SparkSession) -> Location:
    """Configure the checkpoint directory from `spark.checkpoint.dir` and return its location.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            checkpoint_dir = _create_folder(
                Location(spark, f"file:{tempfile.gettempdir()}")
            ).path
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def _create_folder(parent: Location) -> Location:
    folder = parent / f"ridelens-{uuid.uuid4().hex}"
    folder.make_folder()
    fs, path = folder._resolve()
    fs.deleteOnExit(path)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return _create_folder(configure_checkpoint_dir(spark)).path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage. Use for results that several steps read in full."""
    configure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. Prefer this to `checkpoint` for large results that benefit from column pruning."""
    return _materialize_as_parquet(df, create_scratch_folder(df.sparkSession))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like `stage`, but delete the files on exit so that scratch data does not accumulate across micro-batches."""
    folder = _create_folder(configure_checkpoint_dir(df.sparkSession))
    try:
        yield _materialize_as_parquet(df, folder.path)
    finally:
        fs, scratch_path = folder._resolve()
        fs.cancelDeleteOnExit(scratch_path)
        fs.delete(scratch_path, True)


def _materialize_as_parquet(df: DataFrame, folder: str) -> DataFrame:
    df.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
