"""Helpers for writing streams to tables and replaying a stored table as a stream."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelens.sources.storage import Location, create_scratch_folder
from ridelens.sources.versions import KeyedTable

# Trip state is never evicted, so keep it on disk in RocksDB and checkpoint only each batch's changelog. Values
# already set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with a micro-batch handler and a function that reads the result.

    The checkpoint and output tables are both stored under `path`, so a job rebuilt on the same path resumes
    where it stopped. Spark may replay a batch, so `take_batch` receives a tag to use as an idempotency key.
    There is no watermark: trip time is not wall-clock time, and late readings are never dropped.
    `prepare` runs before every start.
    """

    stream: DataFrame
    path: str
    take_batch: Callable[[DataFrame, str], None]
    result: Callable[[], DataFrame]
    prepare: Callable[[], None] | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, passing `trigger` options to Spark, for example `processingTime="1 minute"`."""
        conf = self.stream.sparkSession.conf
        for key, value in STATE_STORE_SETTINGS.items():
            conf.set(key, conf.get(key, value))
        if self.prepare:
            self.prepare()
        writer = self.stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.path}/progress"
        )
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self.take_batch(batch_df, f"batch {batch_id}")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the current result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def build_upsert_job(
    aggregate_df: DataFrame, keys: Sequence[str], path: str
) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregate into a table after each batch."""
    table = KeyedTable(aggregate_df.sparkSession, f"{path}/table", keys)

    @table.listed_once()
    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        if table.find(tag):
            # This batch is already committed, but Spark saves the aggregation state only if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, tag)

    return StreamJob(aggregate_df, path, upsert_batch, table.read)


def replay_as_stream(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as a stream of roughly `num_batches` micro-batches, for backfills."""
    spark = df.sparkSession
    folder = f"{create_scratch_folder(df.sparkSession)}/batches"
    rows_per_file = math.ceil(
        df.count() / (num_batches * spark.sparkContext.defaultParallelism)
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    num_files, _ = Location(spark, folder).usage()
    return spark.readStream.load(
        folder,
        "parquet",
        df.schema,
        maxFilesPerTrigger=max(1, round(num_files / num_batches)),
    )
