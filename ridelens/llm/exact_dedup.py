"""Exact deduplication by Grace hashing.

Records are hash-partitioned by content until every bucket fits in memory, where an open-addressing hash
table finds duplicates by comparing full contents. Hashing cannot split a bucket that holds many duplicates
of one text, so an oversized bucket is first split into runs that fit in memory. Each run is deduplicated,
and its distinct texts are written to a spill table that the next level repartitions with a new hash seed.
At the first level, each input batch is a run. Spill tables are stored in the session's shared directory.
"""

import hashlib
import math
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.arrays import as_contiguous_array, from_binary, to_numpy, to_binary
from ridelens.llm.documents import (
    ID,
    MEGABYTE,
    ROW_BYTES,
    TEXT,
    arrow_schema,
    deduplicate_by_id,
    select_id_and_text,
    map_blocks,
)
from ridelens.llm.words import SPACE, not_space
from ridelens.operators.key_filter import anti_join_keys
from ridelens.operators.slicing import lookup_join
from ridelens.session import get_shuffle_partitions
from ridelens.sources.storage import stage, staged

BUCKET_BYTES = 16 * MEGABYTE
# Runs are sized for at least this many records regardless of text length, so every level shrinks a duplicate group.
MIN_RUN_RECORDS = 8

# `leader` is the row that currently represents the record's duplicate group. The last three columns are
# non-null only for leaders that continue to the next level.
_SPILL_SCHEMA = f"row bigint, {ID} bigint, leader bigint, keep_id bigint, copies bigint, hash bigint, size int, content binary"
_DEDUP_RESULT_COLUMNS = ("leader", "keep_id", "copies")


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept` and the `text_sha256` of its normalised text.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    Exactly one row with the smallest id is kept per duplicate group, even if rows are repeated. Null ids
    sort last. Other columns are ignored, and empty input returns no rows. Texts are never truncated; a task
    holds about `bucket_bytes`, or `MIN_RUN_RECORDS` texts if those are larger.
    """

    def deduplicate_batch(batch):
        batch = batch.sort_by(ID)
        content = normalize_whitespace(batch[TEXT])
        records = {
            "row": batch["row"],
            ID: batch[ID],
            "copies": np.ones(len(batch), np.int64),
            "content": content,
        }
        digests = [hashlib.sha256(text.as_buffer()).hexdigest() for text in content]
        return *_deduplicate_records(pa.table(records), level=0, final=False), digests

    indexed_df = select_id_and_text(docs).withColumn(
        "row", F.monotonically_increasing_id()
    )
    with ExitStack() as spill_stack:
        deduped_df = map_blocks(
            indexed_df,
            deduplicate_batch,
            f"{_SPILL_SCHEMA}, text_sha256 string",
            bucket_bytes // 2,
        )
        spill_df = spill_stack.enter_context(staged(deduped_df))
        resolved_df = _resolve(spill_df, 1, bucket_bytes, spill_stack)
        is_kept = (F.col("row") == F.col("leader")).alias("kept")
        return stage(
            resolved_df.select(
                ID,
                "keep_id",
                F.col("copies").alias("group_size"),
                is_kept,
                "text_sha256",
            )
        )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Apply `deduplicate_by_id`, then return the documents that `find_exact_duplicates` keeps, with all columns."""
    docs = deduplicate_by_id(docs)
    duplicates_df = find_exact_duplicates(docs, bucket_bytes).filter(~F.col("kept"))
    return anti_join_keys(
        docs, duplicates_df.select(F.col(ID).cast(docs.schema[ID].dataType)), ID
    )


def normalize_whitespace(texts: pa.Array) -> pa.Array:
    """Return the texts as UTF-8 bytes, with each run of whitespace collapsed to one space."""
    data, offsets = from_binary(texts)
    is_space = ~not_space(data)
    drop_mask = np.zeros(len(data) + 1, bool)
    drop_mask[1:-1] = is_space[1:] & is_space[:-1]
    drop_mask[offsets] = False
    normalized = np.maximum(data, is_space * SPACE)[~drop_mask[:-1]]
    return to_binary(
        normalized, offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)
    )


def first_occurrence_indices(content: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence, using linear probing with a load factor of at most 0.5.

    All records are probed in lockstep. Equal values share a probe sequence, so the first one claims their slot.
    """
    empty_marker = len(content)
    table = np.full(2 << empty_marker.bit_length(), empty_marker)
    first_indices = np.empty(empty_marker, np.int64)
    pending = np.arange(empty_marker)
    slots = hashes % len(table)
    while len(pending):
        is_empty = table[slots] == empty_marker
        np.minimum.at(table, slots[is_empty], pending[is_empty])
        occupants = table[slots]
        found = occupants == pending
        same_hash = np.flatnonzero(~found & (hashes[occupants] == hashes[pending]))
        found[same_hash] = to_numpy(
            pc.equal(
                content.take(occupants[same_hash]), content.take(pending[same_hash])
            )
        )
        first_indices[pending[found]] = occupants[found]
        pending = pending[~found]
        slots = (slots[~found] + 1) % len(table)
    return first_indices


def _deduplicate_records(records: pa.Table, level: int, final: bool) -> list:
    """Group duplicates in memory and return the `_SPILL_SCHEMA` columns. Records must be sorted by id."""
    content = as_contiguous_array(records["content"])
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(text.as_buffer(), level) >> 1 for text in content],
        np.int64,
    )
    leaders = first_occurrence_indices(content, hashes)
    group_sizes = np.zeros(len(records), np.int64)
    np.add.at(group_sizes, leaders, to_numpy(records["copies"]))
    pending_indices = pa.array(
        leaders, mask=final | (leaders != np.arange(len(records)))
    )
    pending_columns = [
        column.take(pending_indices)
        for column in (pa.array(hashes), pc.binary_length(content), content)
    ]
    rows = as_contiguous_array(records["row"])
    ids = as_contiguous_array(records[ID])
    return [
        rows,
        ids,
        rows.take(leaders),
        ids.take(leaders),
        group_sizes[leaders],
        *pending_columns,
    ]


def _resolve(
    spill_df: DataFrame, level: int, bucket_bytes: int, spill_stack: ExitStack
) -> DataFrame:
    """Recursively partition and deduplicate the leaders, and return the spill table with its final results."""
    leaders_df = spill_df.filter(F.col("hash").isNotNull())
    spill_schema = arrow_schema(_SPILL_SCHEMA)
    estimated_bytes = F.sum(
        F.least(F.col("size") + ROW_BYTES, F.lit(bucket_bytes // MIN_RUN_RECORDS))
    )
    num_buckets = max(
        math.ceil(2 * (leaders_df.agg(estimated_bytes).first()[0] or 0) / bucket_bytes),
        get_shuffle_partitions(spill_df),
    )
    leaders_df = leaders_df.withColumn("bucket", F.col("hash") % num_buckets)
    oversized_df = (
        leaders_df.groupBy("bucket")
        .agg(F.ceil(estimated_bytes / bucket_bytes).alias("runs"))
        .filter("runs > 1")
    )
    # `run` is null for buckets that fit in memory.
    run = F.pmod(F.xxhash64("row", F.lit(level)), "runs").alias("run")
    bucketed_df = lookup_join(leaders_df, oversized_df, ["bucket"], "left").select(
        "bucket", run, "row", ID, "copies", "content"
    )

    def deduplicate_group(key, group):
        return pa.table(
            _deduplicate_records(group.sort_by(ID), level, final=not key[1].is_valid),
            schema=spill_schema,
        )

    deduped_df = spill_stack.enter_context(
        staged(
            bucketed_df.groupBy("bucket", "run").applyInArrow(
                deduplicate_group, _SPILL_SCHEMA
            )
        )
    )
    if not deduped_df.filter(F.col("hash").isNotNull()).isEmpty():
        deduped_df = _resolve(deduped_df, level + 1, bucket_bytes, spill_stack)
    # Each leader is referenced by at most one run of records, so the join key is not skewed.
    resolved_df = deduped_df.select(
        F.col("row").alias("leader"), F.struct(*_DEDUP_RESULT_COLUMNS).alias("later")
    )
    result_columns = {
        name: F.when(F.isnull("later"), F.col(name)).otherwise(F.col("later")[name])
        for name in _DEDUP_RESULT_COLUMNS
    }
    return (
        spill_df.join(resolved_df, "leader", "left")
        .withColumns(result_columns)
        .drop("later")
    )
