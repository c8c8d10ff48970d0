"""Versioned outputs that are overwritten or updated atomically, on any file system and without deleting files.

An output folder holds numbered versions (`v000001`, `v000002`, ...). A version is visible only once its
commit marker exists, so readers still see the previous state if a job fails mid-write. Each folder
supports only one writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.operators.key_filter import prefilter_with_range
from ridelens.session import run_concurrently
from ridelens.sources.storage import Location

VERSION = "_version"

_VERSION_FOLDER_PATTERN = re.compile(r"_?v(\d+)\b")
# Example: `_v000007.from3-<bytes>.<tag>`. Markers written by release 0.1 have `full` or `part` as the middle segment.
_COMMIT_MARKER_PATTERN = re.compile(r"_(v(\d+))\.(?:(full)|part|from(\d+)-(\d+))\.(.*)")


class Version(NamedTuple):
    """A committed write of `size` bytes that supersedes versions from `since` onward and adds to older ones."""

    number: int
    path: str
    since: int
    tag: str
    size: int = 0


class VersionedFolder:
    """Tracks and commits the versions of a single output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)
        self._listing: list[str] | None = None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the directory listing within the context. This is safe for the folder's single writer."""
        previous_listing, self._listing = self._listing, self._names()
        try:
            yield
        finally:
            self._listing = previous_listing

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        versions = []
        for marker in filter(
            None, map(_COMMIT_MARKER_PATTERN.fullmatch, self._names())
        ):
            name, number, full, since, size, tag = marker.groups()
            since = 1 if full else int(since or number)
            versions.append(
                Version(
                    int(number),
                    (self.folder / name).path,
                    since,
                    unquote(tag),
                    int(size or 0),
                )
            )
        return sorted(versions)

    def live(self, as_of: int | None = None) -> list[Version]:
        """Return the versions in the current snapshot, or the one at `as_of`. Superseded versions may be expired."""
        live_versions = []
        for version in reversed(self.history()):
            if (as_of is None or version.number <= as_of) and (
                not live_versions or version.number < live_versions[-1].since
            ):
                live_versions.append(version)
        return live_versions[::-1]

    def find(self, tag: str) -> Version | None:
        """Return the committed version with this tag, or None."""
        return next((version for version in self.history() if version.tag == tag), None)

    def commit(
        self, write_fn: Callable[[Version], None], tag: str, since: int | None = None
    ) -> Version:
        """Write a new version with `write_fn`, then commit it, superseding the versions from `since` onward."""
        names = self._names()
        number = (
            max(
                (
                    int(match[1])
                    for match in map(_VERSION_FOLDER_PATTERN.match, names)
                    if match
                ),
                default=0,
            )
            + 1
        )
        version_folder = self.folder / f"v{number:06d}"
        version = Version(number, version_folder.path, since or number, tag)
        write_fn(version)
        _, size = version_folder.usage()
        marker = f"_v{number:06d}.from{version.since}-{size}.{quote(tag, safe='')}"
        (self.folder / marker).create()
        names.append(marker)
        return version._replace(size=size)

    def _names(self) -> list[str]:
        return self.folder.names() if self._listing is None else self._listing


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> str:
    """Atomically replace the output at `path` by calling `write_fn` on a new version folder; return that folder."""
    return (
        VersionedFolder(spark, path)
        .commit(lambda version: write_fn(version.path), "done", since=1)
        .path
    )


def publish_tables(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Publish tables in one commit, each as `<name>.parquet`, and return DataFrames that read the written files.

    Tables are written concurrently; those passed as callables are also built concurrently.
    """

    def write_table(folder: str, name: str) -> DataFrame:
        df = tables[name] if isinstance(tables[name], DataFrame) else tables[name]()
        df.write.parquet(f"{folder}/{name}.parquet")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")

    published_tables = {}

    def write_all(folder: str) -> None:
        published_tables.update(
            zip(tables, run_concurrently(spark, partial(write_table, folder), tables))
        )

    publish(spark, path, write_all)
    return published_tables


def get_published_folder(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest published version, or None if nothing has been published at `path`."""
    live_versions = VersionedFolder(spark, path).live()
    return live_versions[-1].path if live_versions else None


class AppendTable(VersionedFolder):
    """A Parquet table with idempotent appends: each tagged batch is committed exactly once, even if retried.

    If `partition` is set, each batch is partitioned by that column and the table is read with `scan_partition`.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str | None = None):
        super().__init__(spark, path)
        self._partition = partition

    def append(self, df: DataFrame, tag: str) -> Version:
        """Append `df` unless a batch with this tag has already been committed."""
        with self.listed_once():
            return self.find(tag) or self._write(df, tag)

    def scan(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the given versions (the live ones by default), including the `VERSION` column."""
        paths = [
            version.path for version in (self.live() if versions is None else versions)
        ]
        if not paths:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return self.spark.read.parquet(*paths)

    def scan_partition(self, value: str, schema: StructType) -> DataFrame:
        """Read the live rows of one partition, which may be empty. Files in other partitions are not opened."""
        df = self.spark.read.schema(schema).parquet(
            *(version.path for version in self.live()), recursiveFileLookup=True
        )
        return df.filter(
            F.col("_metadata.file_path").rlike(f"/{self._partition}={value}/[^/]*$")
        )

    def _write(self, df: DataFrame, tag: str, since: int | None = None) -> Version:
        def write_version(version: Version) -> None:
            df.withColumn(VERSION, F.lit(version.number)).write.parquet(
                version.path, partitionBy=self._partition
            )

        return self.commit(write_version, tag, since)


class KeyedTable(AppendTable):
    """A merge-on-read Parquet table with one row per key, sorted by key so that lookups skip most pages.

    An upsert writes only the changed rows, and a read returns the latest row for each key. A version is compacted
    with all newer ones once their total size exceeds `compact_ratio` times its own. Small upserts therefore do not
    rewrite a large table, and both write and read amplification grow logarithmically with table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_ratio: float = 3,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_ratio = compact_ratio

    def upsert(self, updates_df: DataFrame, tag: str) -> Version:
        """Insert or replace rows, given one row per key. Reapplying a committed tag is a no-op."""
        with self.listed_once():
            if existing_version := self.find(tag):
                return existing_version
            if to_compact := self._outgrown():
                updates_df = self._newest(
                    self.scan(to_compact).unionByName(
                        updates_df, allowMissingColumns=True
                    )
                )
            return self._write(
                updates_df.sortWithinPartitions(*self.keys),
                tag,
                to_compact[0].number if to_compact else None,
            )

    def read(
        self, keys: DataFrame | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one at `as_of`, optionally filtered to `keys` on the first key column."""
        live_versions = self.live(as_of)
        df = self.scan(live_versions)
        if keys is not None:
            df = prefilter_with_range(df, keys, self.keys[0]).join(
                keys, self.keys[0], "left_semi"
            )
        return self._newest(df) if len(live_versions) > 1 else df.drop(VERSION)

    def _outgrown(self) -> list[Version]:
        """Return the live versions to compact: the oldest one past the `compact_ratio` threshold and all newer ones."""
        candidates = self.live()
        while (
            candidates
            and sum(newer.size for newer in candidates[1:])
            <= self.compact_ratio * candidates[0].size
        ):
            del candidates[0]
        return candidates

    def _newest(self, df: DataFrame) -> DataFrame:
        """Keep the latest row for each key. Rows with a null version are not yet written, so they take precedence."""
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc_nulls_first(VERSION))
        )
        return (
            df.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age", VERSION)
        )
