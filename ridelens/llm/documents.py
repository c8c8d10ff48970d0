"""Helpers for the documents table and for processing it with vectorised code in size-bounded blocks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelens.llm.arrays import to_numpy, sizes_to_offsets

ID = "doc_id"
TEXT = "text"
ROW = "row"

MEGABYTE = 1 << 20
# Per-row overhead added to the text size, so that blocks of short texts are also bounded.
ROW_BYTES = 64

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * MEGABYTE


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the id and text columns, cast to their standard types."""
    return docs.select(
        F.col(ID).cast("bigint").alias(ID), F.col(TEXT).cast("string").alias(TEXT)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the lexicographically greatest text."""
    docs = docs.where(F.col(ID).isNotNull())
    if docs.groupBy(ID).agg(F.count("*").alias("rows")).where("rows > 1").isEmpty():
        return docs
    return (
        docs.groupBy(ID)
        .agg(F.max_by(F.struct("*"), F.struct(TEXT)).alias(ROW))
        .select(f"{ROW}.*")
    )


def nest_columns(docs: DataFrame) -> DataFrame:
    """Like `select_id_and_text`, but also nest all input columns except the text in a struct to avoid name collisions."""
    row_struct = F.struct(*map(_quote_identifier, docs.drop(TEXT).columns))
    return docs.select(
        F.col(ID).cast("bigint").alias(ID),
        F.col(TEXT).cast("string").alias(TEXT),
        row_struct.alias(ROW),
    )


def unnest_columns(result: DataFrame, original: DataFrame) -> DataFrame:
    """Reverse `nest_columns(original)`. Other columns of `result` replace those with the same name or are appended."""
    result_names = [name for name in result.columns if name != ROW]
    retained_names = [
        name
        for name in original.columns
        if name.lower() in result_names or name.lower() != TEXT
    ]
    restored_columns = [
        F.col(name) if name.lower() in result_names else F.col(ROW)[name].alias(name)
        for name in retained_names
    ]
    return result.select(
        *restored_columns,
        *(name for name in result_names if name not in map(str.lower, retained_names)),
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def total_text_bytes(df: DataFrame, column: str = TEXT) -> int:
    """Return the total size of `column` in bytes, including the per-row overhead that `rebatch_by_bytes` counts."""
    return (
        df.agg(F.sum(F.coalesce(F.octet_length(column), F.lit(0)) + ROW_BYTES)).first()[
            0
        ]
        or 0
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int = MEGABYTE, column: str = TEXT
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, emitting each once it reaches `block_bytes` of `column`. Rows are never split."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = sizes_to_offsets(
            to_numpy(pc.binary_length(batch[column]).fill_null(0)) + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:end])
            remaining_bytes = remaining_bytes - (offsets[end] - offsets[start])
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
                if block_bytes > MEGABYTE:
                    release_memory()
    if pending:
        yield pa.concat_batches(pending)
    release_memory()


def release_memory() -> None:
    """Return freed Arrow and NumPy buffers to the OS. Reused workers would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to the Arrow schema that tasks must return."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    block_bytes: int = MEGABYTE,
    column: str = TEXT,
) -> DataFrame:
    """Apply `func` to each block from `rebatch_by_bytes`. It must return the columns of `schema`, in order."""
    output_schema = arrow_schema(schema)

    def process_partition(batches):
        for block in rebatch_by_bytes(batches, block_bytes, column):
            yield pa.record_batch(list(func(block)), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def annotate(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    block_bytes: int = MEGABYTE,
    column: str = TEXT,
) -> DataFrame:
    """Add the columns of `schema` by applying `func` to blocks of `column`. Only that column is sent to Python.

    A worker holds an entire Arrow batch and its results in memory, so batches are capped at `BATCH_BYTES` unless
    the session already configures a limit.
    """
    output_schema = arrow_schema(schema)
    conf = df.sparkSession.conf
    conf.set(BATCH_BYTES_CONF, conf.get(BATCH_BYTES_CONF, str(BATCH_BYTES)))

    @F.arrow_udf(schema)
    def annotate_batch(values: pa.Array) -> pa.Array:
        blocks = rebatch_by_bytes(
            [pa.record_batch({column: values})], block_bytes, column
        )
        results = [
            pa.record_batch(list(func(block[column])), schema=output_schema)
            for block in blocks
        ]
        return pa.concat_batches(results).to_struct_array()

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when its result is filtered.
    result_struct = annotate_batch.asNondeterministic()(
        F.col(column).cast("string") if column == TEXT else column
    )
    struct_name = output_schema.names[0]
    return df.withColumn(struct_name, result_struct).withColumns(
        {name: F.col(struct_name)[name] for name in output_schema.names}
    )


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Broadcast `args` and return a getter for tasks that computes `factory(*args)` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_build
