"""Corpus-wide lookups for items that are far smaller and more numerous than documents.

Words, signatures and word n-grams are too small to shuffle as one Spark row each. Instead, each block of
documents sends its queries to hash buckets, as one compressed message per bucket. A bucket resolves the
queries from all blocks, and the responses are joined back to their blocks. A block queries each value only
once, however often it occurs, so hot keys cannot skew a bucket.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.llm.arrays import change_mask, to_numpy
from ridelens.llm.documents import (
    ID,
    MEGABYTE,
    TEXT,
    arrow_schema,
    rebatch_by_bytes,
    release_memory,
)
from ridelens.session import get_shuffle_partitions

FAN_OUT_CONF = "spark.ridelens.llm.fanOut"
BLOCK_BYTES_CONF = "spark.ridelens.llm.blockBytes"
# Above this many buckets, messages would be tiny, so they are merged in an extra shuffle in each direction.
DEFAULT_FAN_OUT = 4096

# Minimum input size that justifies a task, and maximum number of buckets per task.
_MIN_TASK_BYTES = 1 << 18
_MAX_BUCKETS_PER_TASK = 8
# Steps of the plastic-number sequence, which distributes (partition, block) pairs far more evenly than a hash.
_LOW_DISCREPANCY_STEPS = (0.7548776662466927, 0.5698402909980532)

_MESSAGE_SCHEMA = "address int, waits boolean, parcel binary"
_BLOCK, _BUCKET = "_block", "_bucket"


class LookupRequest(NamedTuple):
    """A block's queries (`questions`), and the `context` tables needed to process the responses.

    Queries with equal `hashes` are routed to the same bucket.
    """

    questions: pa.Table
    hashes: np.ndarray
    context: Sequence[pa.Table | pa.RecordBatch]


def distributed_lookup(
    docs: DataFrame,
    build_request: Callable[[pa.RecordBatch], LookupRequest],
    resolve: Callable[[pa.Table], pa.Table],
    finalize: Callable[..., Sequence],
    schema: str | StructType,
    total_bytes: int,
    block_bytes: int = 4 * MEGABYTE,
    payload: str = TEXT,
) -> DataFrame:
    """Run `build_request` on each document block, `resolve` on each query bucket, then `finalize` on each block.

    `resolve` returns one row per query. `finalize(responses, *context)` receives them in the block's query
    order, or None if it had no queries, and returns the columns of `schema`. There are as many buckets as
    blocks, so task memory scales with `block_bytes` rather than `total_bytes`, the size of the `payload` column.
    Each partition of `docs` must contain the same rows when recomputed, as it does for a stored table.
    """
    block_bytes = int(docs.sparkSession.conf.get(BLOCK_BYTES_CONF, str(block_bytes)))
    routes = _plan_routes(docs, total_bytes, block_bytes)
    output_schema = arrow_schema(schema)

    def send_requests(batches):
        partition_id = TaskContext.get().partitionId()
        for block_index, block in enumerate(
            rebatch_by_bytes(batches, block_bytes, payload)
        ):
            address = int(
                np.dot((partition_id, block_index), _LOW_DISCREPANCY_STEPS)
                % 1
                * routes.addresses
            )
            block_id = (partition_id << 16 | block_index) * routes.addresses + address
            queries, hashes, context = build_request(block)
            route = pa.table(
                {
                    _BLOCK: np.full(len(hashes), block_id),
                    _BUCKET: routes.address_of(hashes),
                }
            )
            yield from routes.parcels(
                _concat_columns(queries, route), _BUCKET, sender=address
            ).to_batches()
            serialized = _serialize_tables([route.select([_BUCKET]), *context])
            block_state = pa.table(
                {_BLOCK: [block_id] * len(serialized), "parcel": serialized}
            )
            yield from _build_message_rows(
                [address], True, _serialize_tables([block_state])
            ).to_batches()

    def resolve_bucket(key, group):
        queries = _deserialize_and_concat(group)
        results = _concat_columns(
            resolve(queries.drop_columns([_BLOCK, _BUCKET])),
            queries.select([_BLOCK, _BUCKET]),
        )
        return routes.parcels(results, _BLOCK, sender=key[0].as_py())

    def finalize_blocks(block_states, replies):
        responses = _deserialize_and_concat(replies) if len(replies) else None
        outputs = []
        for block in _deserialize_tables(block_states):
            route, *context = _deserialize_tables(block)
            block_responses = (
                _restore_request_order(responses, block[_BLOCK][0], route)
                if len(route)
                else None
            )
            outputs.append(
                pa.table(
                    list(finalize(block_responses, *context)), schema=output_schema
                )
            )
        release_memory()
        return pa.concat_tables(outputs)

    # Sort so that a task retried after executor loss produces the same blocks with the same ids.
    sent = routes.shuffle(
        docs.sortWithinPartitions(ID, payload).mapInArrow(
            send_requests, _MESSAGE_SCHEMA
        )
    )
    # The partition id blocks filter pushdown, so both branches reuse the shuffle and `build_request` runs once.
    is_state = F.when(F.spark_partition_id() >= 0, F.col("waits"))
    replies = routes.shuffle(
        routes.deliver(sent.filter(~is_state), _BUCKET).applyInArrow(
            resolve_bucket, _MESSAGE_SCHEMA
        )
    )
    return (
        sent.filter(is_state)
        .groupBy("address")
        .cogroup(routes.deliver(replies, _BLOCK))
        .applyInArrow(finalize_blocks, schema)
    )


class _RoutingPlan(NamedTuple):
    """Multi-hop message routing. Each hop merges the messages for `spans[hop]` consecutive addresses."""

    addresses: int
    spans: list[int]
    tasks: int

    def address_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys % self.addresses).astype(np.min_scalar_type(self.addresses))

    def parcels(self, rows: pa.Table, key: str, sender: int, hop: int = 0) -> pa.Table:
        """Build one message per destination span. Senders are assigned round-robin to the addresses in a span."""
        span = self.spans[hop]
        span_ids = self.address_of(to_numpy(rows[key])) // span
        order = np.argsort(span_ids, kind="stable")
        rows, starts = rows.take(order), np.flatnonzero(change_mask(span_ids[order]))
        serialized = _serialize_tables(
            rows[start:end] for start, end in zip(starts, [*starts[1:], len(rows)])
        )
        return _build_message_rows(
            span_ids[order[starts]] * span + sender % span, False, serialized
        )

    def shuffle(self, messages: DataFrame) -> DataFrame:
        return messages.repartitionById(self.tasks, "address")

    def deliver(self, shuffled: DataFrame, key: str) -> GroupedData:
        """Route messages through any hops remaining after the first shuffle, and group them by address."""
        for hop in range(1, len(self.spans)):
            shuffled = self._relay(shuffled, key, hop)
        return shuffled.groupBy("address")

    def _relay(self, shuffled: DataFrame, key: str, hop: int) -> DataFrame:
        def merge_messages(address, group):
            return self.parcels(
                _deserialize_and_concat(group), key, address[0].as_py(), hop
            )

        return self.shuffle(
            shuffled.groupBy("address").applyInArrow(merge_messages, _MESSAGE_SCHEMA)
        )


def _plan_routes(docs: DataFrame, total_bytes: int, block_bytes: int) -> _RoutingPlan:
    num_tasks = min(total_bytes // _MIN_TASK_BYTES + 2, get_shuffle_partitions(docs))
    min_buckets = max(math.ceil(total_bytes / block_bytes), num_tasks, 2)
    num_hops = math.ceil(
        math.log(
            min_buckets,
            int(docs.sparkSession.conf.get(FAN_OUT_CONF, str(DEFAULT_FAN_OUT))),
        )
    )
    fan_out = math.ceil(min_buckets ** (1 / num_hops))
    num_addresses, *spans = (fan_out**power for power in range(num_hops, -1, -1))
    return _RoutingPlan(
        num_addresses, spans, max(num_tasks, num_addresses // _MAX_BUCKETS_PER_TASK)
    )


def _restore_request_order(
    responses: pa.Table, block_id: pa.Scalar, route: pa.Table
) -> pa.Table:
    """Return a block's responses in query order. Each bucket's responses are sent together and keep their order."""
    responses = responses.filter(pc.equal(responses[_BLOCK], block_id))
    indices = np.empty(len(route), np.int64)
    indices[to_numpy(pc.sort_indices(route[_BUCKET]))] = to_numpy(
        pc.sort_indices(responses[_BUCKET])
    )
    return responses.drop_columns([_BLOCK, _BUCKET]).take(indices)


def _concat_columns(left: pa.Table, right: pa.Table) -> pa.Table:
    return pa.table(
        left.columns + right.columns, names=left.column_names + right.column_names
    )


def _build_message_rows(
    addresses: Sequence[int], is_state: bool, payloads: pa.Array
) -> pa.Table:
    columns = [
        np.asarray(addresses, np.int32),
        np.full(len(payloads), is_state),
        payloads,
    ]
    return pa.table(columns, names=["address", "waits", "parcel"])


def _serialize_tables(tables: Iterable[pa.Table | pa.RecordBatch]) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for table in tables:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write(table)
        payloads.append(compressor.compress(sink.getvalue()))
    return pa.array(payloads, pa.binary())


def _deserialize_tables(rows: pa.Table) -> list[pa.Table]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [
        pa.ipc.open_stream(decompress(payload.as_buffer())).read_all()
        for payload in rows["parcel"]
    ]


def _deserialize_and_concat(rows: pa.Table) -> pa.Table:
    return pa.concat_tables(_deserialize_tables(rows)).combine_chunks()
