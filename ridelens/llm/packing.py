"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long.

Only the length histogram is collected to the driver. `packing_plan` turns it into numbered slots for each length,
and each piece is assigned the slot matching its rank among pieces of the same length.
"""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.documents import ID
from ridelens.llm.packing_plan import Configuration, plan_sequences
from ridelens.llm.tokens import IDS, TOKEN_DTYPE, token_count
from ridelens.session import get_shuffle_partitions
from ridelens.sources.storage import stage
from ridelens.sources.tables import create_literal_table

# Each row maps ranks [`first`, `end`) of a slice to a run of identical sequences with `each` slots of that length.
_SLOT_SCHEMA = "length bigint, slice bigint, first bigint, end bigint, sequence bigint, each bigint, offset bigint"
_SLICES_PER_PARTITION = 4


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split each row into pieces of `capacity` tokens, plus a shorter final piece for any remainder.

    Returns `doc_id`, `piece`, `start`, `length` and `ids`. Rows with null or empty ids produce no pieces.
    """
    piece_bytes = capacity * TOKEN_DTYPE.itemsize
    last_piece = F.floor((token_count() - 1) / capacity).cast("int")

    def split_ids(ids):
        return F.transform(
            F.sequence(F.lit(0), last_piece),
            lambda i: F.substring(ids, i * piece_bytes + 1, piece_bytes),
        )

    # Bind the ids to a lambda variable so they are copied out of the row once rather than once per piece.
    chunks = F.transform(F.array(IDS), split_ids)[0]
    pieces = tokenized.select(
        ID, F.posexplode(F.when(last_piece >= 0, chunks)).alias("piece", IDS)
    )
    start = (F.col("piece").cast("bigint") * capacity).alias("start")
    return pieces.select(ID, "piece", start, token_count().alias("length"), IDS)


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence. Sequences are filled contiguously from 0.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises an error. All
    columns are preserved. Duplicate rows and rows with a null id each get their own slot, and empty input
    returns no rows. Planning takes a few seconds regardless of the number of pieces, but grows with `capacity`.
    """
    spark = pieces.sparkSession
    # Rank pieces by this hash so that a retried task assigns them the same slots.
    row_hash = F.xxhash64(ID, "piece", *{IDS}.intersection(pieces.columns)).alias(
        "draw"
    )
    df = pieces.drop("sequence_id", "offset").select(
        F.col("length").cast("bigint"), row_hash, F.struct("*").alias("row")
    )
    df = stage(df)
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} piece(s) have no length from 1 to {capacity}")
        histogram[length] = count

    # Salt frequent lengths into slices to avoid skew. The total is at most one per length plus a few per partition.
    slice_rows = max(
        1,
        math.ceil(
            histogram.sum() / (_SLICES_PER_PARTITION * get_shuffle_partitions(df))
        ),
    )
    slices = spark.createDataFrame(
        pa.table(
            {"length": np.arange(capacity + 1), "slices": -(-histogram // slice_rows)}
        )
    )
    df = df.join(F.broadcast(slices.filter("slices > 0")), "length").withColumn(
        "slice", F.pmod("draw", "slices")
    )
    slice_sizes = sorted(df.groupBy("length", "slice").count().collect())
    slots = create_literal_table(
        spark, _allocate_slots(plan_sequences(histogram), slice_sizes), _SLOT_SCHEMA
    )

    rank = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("draw")) - 1
    )
    joined = df.withColumn("rank", rank).join(F.broadcast(slots), ["length", "slice"])
    return joined.filter("rank >= first AND rank < end").selectExpr(
        "row.*",
        "sequence + (rank - first) DIV each AS sequence_id",
        "offset + (rank - first) % each * length AS offset",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", ID, IDS))).alias(
        "pieces"
    )
    ids = F.aggregate(
        f"pieces.{IDS}", F.lit(b""), lambda acc, x: F.concat(acc, x)
    ).alias(IDS)
    sequences = assigned_pieces.groupBy("sequence_id").agg(sorted_pieces)
    doc_ids = F.col(f"pieces.{ID}").alias("doc_ids")
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", ids, doc_ids, offsets)


def _allocate_slots(
    plan: dict[Configuration, int], slice_sizes: list[tuple[int, int, int]]
) -> list[tuple]:
    """Allocate the plan's slots to each length's slices. `first` is negative if a run began in an earlier slice."""
    runs = defaultdict(list)
    allocated = Counter()
    sequence_id = 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for length, count in Counter(configuration).items():
            runs[length].append(
                (
                    allocated[length],
                    allocated[length] + num_sequences * count,
                    sequence_id,
                    count,
                    offset,
                )
            )
            allocated[length] += num_sequences * count
            offset += length * count
        sequence_id += num_sequences
    slots, next_rank = [], Counter()
    for length, slice_id, size in slice_sizes:
        start = next_rank[length]
        overlapping = (
            run for run in runs[length] if run[0] < start + size and run[1] > start
        )
        slots += [
            (length, slice_id, first - start, end - start, *placement)
            for first, end, *placement in overlapping
        ]
        next_rank[length] += size
    return slots
