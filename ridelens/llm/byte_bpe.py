"""Byte-level BPE that encodes each distinct word in the corpus once.

Texts are split into pre-tokens, which are dictionary-encoded within each block of documents. The distinct
pre-tokens are hash-partitioned, so all blocks send a given word to the same bucket, where it is encoded
once. The token ids are then joined back to the blocks and reassembled in their original order.
"""

import base64
import heapq
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ridelens.llm.arrays import (
    as_contiguous_array,
    from_binary,
    gather_binary,
    to_numpy,
    sizes_to_offsets,
    to_binary,
)
from ridelens.llm.documents import (
    MEGABYTE,
    ROW,
    TEXT,
    annotate,
    nest_columns,
    cache_per_worker,
    total_text_bytes,
    unnest_columns,
)
from ridelens.llm.lookups import LookupRequest, distributed_lookup
from ridelens.llm.tokens import IDS, TOKEN_DTYPE
from ridelens.llm.words import hash_spans

# GPT-2 pre-tokenisation pattern: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger blocks deduplicate more words locally, which reduces shuffle volume.
BLOCK_BYTES = 7 * MEGABYTE

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a `.tiktoken` file as a mapping from token bytes to id. All 256 single-byte tokens must be present."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not a byte-level vocabulary")
    return ranks


def encode_texts(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Replace `text` with `ids`, the token ids of each match of `pattern` in order, without special tokens.

    Every row is encoded in full and keeps its other columns, even if its document id is duplicated or null.
    Null or empty text produces no token ids, and an empty input produces no rows.
    """
    nested_df = nest_columns(docs)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    compact_dtype = np.min_scalar_type(max(ranks.values()))

    def build_request(block):
        pretokens = [
            pa.array(pretokenize(text or "", pattern), pa.large_string())
            for text in block[TEXT].to_pylist()
        ]
        words = pa.concat_arrays(pretokens).dictionary_encode()
        # Number the words by descending frequency and store one column per byte, so the indices compress well.
        by_frequency = np.argsort(-np.bincount(to_numpy(words.indices)), kind="stable")
        byte_planes = (
            np.argsort(by_frequency)
            .astype(np.int32)[to_numpy(words.indices)]
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        doc_rows = pa.table(
            {ROW: block[ROW], "words": [len(doc_words) for doc_words in pretokens]}
        )
        context = [doc_rows, pa.table(list(byte_planes), names=list("abcd"))]
        distinct_words = words.dictionary.take(by_frequency)
        data, offsets = from_binary(distinct_words)
        return LookupRequest(
            pa.table({"word": distinct_words}),
            hash_spans(data, offsets[:-1], offsets[1:]),
            context,
        )

    def encode_distinct_words(bucket):
        words = as_contiguous_array(bucket["word"]).dictionary_encode()
        ids = []
        sizes = []
        vocab = broadcast_ranks.value
        for word in words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        ):
            ids += (word_ids := merge_bytes(word, vocab))
            sizes.append(len(word_ids))
        return pa.table(
            {
                IDS: to_binary(
                    np.array(ids, compact_dtype), sizes_to_offsets(np.array(sizes))
                ).take(words.indices)
            }
        )

    def reassemble(encoded, doc_rows, byte_planes):
        if encoded is None:
            return doc_rows[ROW], [b""] * len(doc_rows)
        word_indices = (
            np.column_stack([to_numpy(plane) for plane in byte_planes.columns])
            .view(np.int32)
            .ravel()
        )
        ids, offsets = gather_binary(
            as_contiguous_array(encoded[IDS]),
            word_indices,
            sizes_to_offsets(to_numpy(doc_rows["words"])),
            compact_dtype,
        )
        return doc_rows[ROW], to_binary(ids.astype(TOKEN_DTYPE), offsets)

    schema = StructType([nested_df.schema[ROW], *StructType.fromDDL(f"{IDS} binary")])
    return unnest_columns(
        distributed_lookup(
            nested_df,
            build_request,
            encode_distinct_words,
            reassemble,
            schema,
            total_text_bytes(nested_df),
            BLOCK_BYTES,
        ),
        docs,
    )


def decode_ids(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Add a `decoded` column with the bytes for `ids`. Null ids decode to empty bytes; an unknown id raises an error.

    The id-to-bytes table is no larger than the vocabulary, so it is broadcast for a map-side lookup.
    """
    get_token_bytes = cache_per_worker(
        encoded_df.sparkSession, _build_token_bytes_table, ranks
    )

    def decode(column):
        ids, offsets = from_binary(column, TOKEN_DTYPE)
        token_bytes = get_token_bytes()
        tokens = token_bytes.take(np.minimum(ids, len(token_bytes) - 1))
        if tokens.null_count:
            raise ValueError(
                f"id {ids[to_numpy(tokens.is_null())][0]} is not in the vocabulary"
            )
        data, byte_offsets = from_binary(tokens)
        return [to_binary(data, byte_offsets[offsets])]

    return annotate(encoded_df, decode, "decoded binary", column=IDS)


def pretokenize(text: str, pattern: str = SPLIT_PATTERN) -> list[str]:
    """Return the matches of `pattern`, classifying letters and digits the same way as tokenizer libraries.

    `regex` is faster, but its Unicode tables are newer: it treats recently added characters as letters where
    those libraries treat them as symbols. Text containing such a character falls back to the `tokenizers` engine.
    """
    if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
        return regex.findall(pattern, text)
    return [
        word
        for word, _ in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            text
        )
    ]


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Candidate merges are kept in a heap, so a word of n bytes takes O(n log n) steps.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # The token at `start` ends at `ends[start]`, which is set to 0 once it is merged into the previous token.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def _build_token_bytes_table(ranks: Ranks) -> pa.Array:
    """Return token bytes indexed by id, with nulls for unused ids and a trailing null for out-of-range ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
        pa.large_binary(),
    )
