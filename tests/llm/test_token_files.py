"""Tests for length-limited Huffman coding against exhaustive search, and for token file round trips."""

from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from ridelens.llm.arrays import sizes_to_offsets
from ridelens.llm.huffman import HuffmanCode, code_lengths
from ridelens.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from ridelens.llm.tokens import TOKEN_DTYPE
from ridelens.sources.tables import create_literal_table
from tests.llm.corpora import to_sorted_tuples

TOKENIZED_SCHEMA = "doc_id bigint, ids binary, shard string, start string"


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
@settings(deadline=None, database=None)
def test_code_lengths_are_optimal_within_length_limit(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_length_limit_is_enforced_for_skewed_counts_and_rejected_if_too_small():
    assert code_lengths(2 ** np.arange(40), 8).max() == 8
    with pytest.raises(ValueError, match="cannot be coded"):
        code_lengths(np.ones(9, int), 3)


def test_codes_are_canonical_and_blocks_start_at_checkpoints():
    code = HuffmanCode(np.array([4, 7, 8, 9]), np.array([3, 2, 3, 1]), block_tokens=2)
    data, offsets, checkpoints = code.encode(
        np.array([9, 7, 4, 8, 7]), np.array([0, 5])
    )
    assert (bytes(data[: offsets[-1]]), checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_10_00000]),
        [0, 3, 9],
    )
    assert code.decode(data, offsets, checkpoints[1:2], np.array([2])).tolist() == [
        4,
        8,
    ]


@given(
    st.lists(st.lists(st.integers(0, 30), max_size=40), min_size=1, max_size=5),
    st.integers(1, 9),
)
@settings(deadline=None, database=None)
def test_encode_decode_round_trip(sequences, block_tokens):
    ids = np.array(sum(sequences, []), np.int64)
    sizes = np.array([len(sequence) for sequence in sequences])
    code = HuffmanCode(
        np.unique(ids), code_lengths(2 ** np.unique(ids), 18), block_tokens
    )
    assert (
        code.decode(*code.encode(ids, sizes_to_offsets(sizes)), sizes).tolist()
        == ids.tolist()
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write a multi-file token dataset and return its path and ordered (doc_id, ids) rows."""
    rng = np.random.default_rng(0)
    path = str(tmp_path_factory.mktemp("tokens") / "corpus")
    sizes = [3, 0, 1, 16, 17, 100_000, *rng.integers(0, 300, 60)]
    token_buffers = [
        (rng.zipf(1.2, size) % 70_000).astype(TOKEN_DTYPE).tobytes() for size in sizes
    ]
    rows = [(2**33 * i, ids) for i, ids in enumerate(token_buffers, start=-9)]
    rows = [(None, rows[9][1]), *rows[:20], *rows[19:]]
    reversed_rows = [
        (doc_id, ids or None, "mine", "mine") for doc_id, ids in rows[::-1]
    ]
    write_token_files(
        create_literal_table(spark, reversed_rows, TOKENIZED_SCHEMA).repartition(3),
        path,
        max_code_bits=15,
        block_tokens=16,
    )
    return path, rows


def test_documents_round_trip_with_token_offsets(spark, written):
    path, rows = written
    sizes = [len(ids) // 4 for _, ids in rows]
    starts = accumulate(sizes, initial=0)
    expected = [
        (doc_id, start, size, ids)
        for (doc_id, ids), start, size in zip(rows, starts, sizes)
    ]
    assert to_sorted_tuples(
        (*row[:3], bytes(row.ids)) for row in read_token_files(spark, path).collect()
    ) == to_sorted_tuples(expected)


def test_files_are_sorted_by_doc_id_and_compressed(written):
    path, rows = written
    files = [
        pq.read_table(file).to_pydict()
        for file in sorted(Path(path, "documents").glob("*.parquet"))
    ]
    assert len(files) > 3 and sum((file["doc_id"] for file in files), []) == [
        doc_id for doc_id, _ in rows
    ]
    assert (
        sum(len(payload) for file in files for payload in file["payload"])
        < sum(len(ids) for _, ids in rows) / 3
    )


@pytest.mark.parametrize(
    ("first", "end"), [(0, 5), (100, 100), (150, 1000), (99_990, 10**9)]
)
def test_reads_arbitrary_token_range(spark, written, first, end):
    path, rows = written
    parts = sorted(
        read_token_range(spark, path, first, end).collect(), key=lambda row: row.start
    )
    assert (
        b"".join(row.ids for row in parts)
        == b"".join(ids for _, ids in rows)[4 * first : 4 * end]
    )
    assert [row.start for row in parts] == list(
        accumulate((row.n_tokens for row in parts), initial=first)
    )[:-1]


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, tmp_path):
    empty_df = create_literal_table(spark, [], TOKENIZED_SCHEMA)
    path = str(tmp_path)
    write_token_files(empty_df, path)
    assert read_token_files(spark, path).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(empty_df, path)
