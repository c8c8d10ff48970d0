"""Read and write a tokenized corpus, Huffman-coded using its own token frequencies.

A corpus directory contains two Parquet tables, so it works on any storage backend and tolerates task failures:

- `documents`: `doc_id`, `start` (the total token count of all preceding documents), `n_tokens`, `checkpoints`
  and the encoded `payload`, sorted by id within and across files.
- `codebook`: each `token`, its code `length`, and `block_tokens`. It is written last, so a directory without
  it is an incomplete write.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.arrays import from_binary, to_numpy, sizes_to_offsets, to_binary
from ridelens.llm.documents import ID, MEGABYTE, map_blocks, cache_per_worker
from ridelens.llm.huffman import HuffmanCode, code_lengths
from ridelens.llm.tokens import IDS, TOKEN_DTYPE, token_count
from ridelens.session import get_shuffle_partitions
from ridelens.sources.storage import staged

_MIN_ID = -(1 << 63)


def write_token_files(
    tokenized_df: DataFrame,
    path: str,
    max_code_bits: int = 18,
    block_tokens: int = 128,
    shard_tokens: int = 1 << 27,
) -> None:
    """Write `doc_id` and `ids` to a new directory, in shards of up to roughly `shard_tokens` tokens.

    Every row is written in full, and other columns are ignored. Rows with a null `doc_id` sort first, and ties
    are broken by payload. Null `ids` are treated as empty. Empty input produces an empty corpus.
    """
    spark = tokenized_df.sparkSession
    df = tokenized_df.select(
        F.col(ID).cast("bigint"),
        IDS,
        F.coalesce(token_count(), F.lit(0)).alias("n_tokens"),
    )
    with staged(df) as df:
        tokens, counts = _token_counts(df)
        lengths = code_lengths(counts, max_code_bits)
        get_codec = cache_per_worker(spark, HuffmanCode, tokens, lengths, block_tokens)
        num_shards = max(
            math.ceil(counts.sum() / shard_tokens), get_shuffle_partitions(df)
        )
        shard_bounds = spark.sparkContext.broadcast(_shard_bounds(df, num_shards))

        def encode_batch(batch):
            min_ids, token_offsets = shard_bounds.value
            shard_ids = (
                np.searchsorted(
                    min_ids, to_numpy(batch[ID].fill_null(_MIN_ID)), "right"
                )
                - 1
            )
            data, byte_offsets, checkpoints = get_codec().encode(
                *from_binary(batch[IDS], TOKEN_DTYPE)
            )
            block_counts = get_codec().blocks_in(to_numpy(batch["n_tokens"]))
            row_checkpoints = pa.LargeListArray.from_arrays(
                sizes_to_offsets(block_counts), checkpoints
            )
            return (
                shard_ids,
                batch[ID],
                token_offsets[shard_ids],
                batch["n_tokens"],
                row_checkpoints,
                to_binary(data, byte_offsets),
            )

        schema = f"shard int, {ID} bigint, start bigint, n_tokens bigint, checkpoints array<bigint>, payload binary"
        encoded_df = map_blocks(df, encode_batch, schema, column=IDS).repartitionById(
            num_shards, "shard"
        )
        preceding_window = (
            Window.partitionBy("shard")
            .orderBy(ID, "payload")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        documents_df = encoded_df.withColumn(
            "start",
            F.col("start")
            + F.coalesce(F.sum("n_tokens").over(preceding_window), F.lit(0)),
        )
        documents_df.drop("shard").write.parquet(f"{path}/documents")
    codebook = pa.table(
        {
            "token": tokens,
            "length": lengths,
            "block_tokens": np.full(len(tokens), block_tokens),
        }
    )
    spark.createDataFrame(codebook).coalesce(1).write.parquet(f"{path}/codebook")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` for every document in a corpus directory."""
    return _decode_rows(
        spark.read.parquet(f"{path}/documents"), _read_codebook(spark, path)
    )


def read_token_range(spark: SparkSession, path: str, first: int, end: int) -> DataFrame:
    """Like `read_token_files`, but read only the token range `[first, end)`, decoding just the blocks it overlaps."""
    codebook = _, _, block_tokens = _read_codebook(spark, path)
    doc_start = F.col("start")
    doc_end = F.col("start") + F.col("n_tokens")
    overlapping_df = spark.read.parquet(f"{path}/documents").filter(
        (doc_start < end) & (doc_end > first) & F.lit(first < end)
    )
    skip_tokens = F.greatest(first - doc_start, F.lit(0))
    skip_blocks = F.floor(skip_tokens / block_tokens)
    decode_size = F.least(doc_end, F.lit(end)) - doc_start - skip_blocks * block_tokens
    checkpoints = F.slice(
        "checkpoints", skip_blocks + 1, F.ceil(decode_size / block_tokens)
    )
    pruned_df = overlapping_df.withColumns(
        {
            "start": doc_start + skip_blocks * block_tokens,
            "n_tokens": decode_size,
            "checkpoints": checkpoints,
        }
    )
    ids = F.substr(F.col(IDS), (skip_tokens * TOKEN_DTYPE.itemsize + 1).cast("int"))
    trimmed_columns = {
        "start": doc_start + skip_tokens,
        "n_tokens": F.col("n_tokens") - skip_tokens,
        IDS: ids,
    }
    return _decode_rows(pruned_df, codebook).withColumns(trimmed_columns)


def _token_counts(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and their corpus counts. Collects at most one row per vocabulary entry."""

    def count_tokens(batch):
        counts = np.bincount(from_binary(batch[IDS], TOKEN_DTYPE)[0])
        return np.flatnonzero(counts), counts[counts > 0]

    counts_df = map_blocks(
        df.select(IDS), count_tokens, "token bigint, uses bigint", 8 * MEGABYTE, IDS
    )
    totals = (
        counts_df.groupBy("token")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
        .sort_by("token")
    )
    return to_numpy(totals["token"]), to_numpy(totals["uses"])


def _shard_bounds(df: DataFrame, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition by id into at most `num_shards` shards and return each shard's minimum id and token offset."""
    sizes_df = df.select(
        F.coalesce(ID, F.lit(_MIN_ID)).alias(ID), "n_tokens"
    ).repartitionByRange(num_shards, ID)
    by_shard = sizes_df.withColumn("shard", F.spark_partition_id()).groupBy("shard")
    totals = (
        by_shard.agg(F.min(ID).alias(ID), F.sum("n_tokens").alias("n_tokens"))
        .toArrow()
        .sort_by(ID)
    )
    return to_numpy(totals[ID]), sizes_to_offsets(to_numpy(totals["n_tokens"]))


def _read_codebook(
    spark: SparkSession, path: str
) -> tuple[np.ndarray, np.ndarray, int]:
    codebook = spark.read.parquet(f"{path}/codebook").toArrow()
    block_tokens = int(to_numpy(codebook["block_tokens"]).max(initial=1))
    return to_numpy(codebook["token"]), to_numpy(codebook["length"]), block_tokens


def _decode_rows(
    df: DataFrame, codebook: tuple[np.ndarray, np.ndarray, int]
) -> DataFrame:
    get_codec = cache_per_worker(df.sparkSession, HuffmanCode, *codebook)

    def decode_batch(batch):
        sizes = to_numpy(batch["n_tokens"])
        ids = get_codec().decode(
            *from_binary(batch["payload"]),
            to_numpy(batch["checkpoints"].flatten()),
            sizes,
        )
        return (
            batch[ID],
            batch["start"],
            batch["n_tokens"],
            to_binary(ids, sizes_to_offsets(sizes)),
        )

    return map_blocks(
        df,
        decode_batch,
        f"{ID} bigint, start bigint, n_tokens bigint, {IDS} binary",
        column="payload",
    )
