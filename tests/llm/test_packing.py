"""Tests for sequence packing: plans against bounds and known optima, and round trips of packed sequences."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.llm.packing import assemble_sequences, assign_sequences, split_into_pieces
from ridelens.llm.packing_plan import (
    knapsack_values,
    plan_sequences,
    round_solution,
    solve_relaxation,
)
from ridelens.llm.tokens import TOKEN_DTYPE
from ridelens.sources.tables import create_literal_table
from tests.llm.corpora import to_sorted_tuples

HISTOGRAMS = st.lists(
    st.sampled_from([0, 0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=40
)


def count_pieces_by_length(plan, size):
    return sum(
        (
            np.bincount(lengths, minlength=size) * count
            for lengths, count in plan.items()
        ),
        np.zeros(size, int),
    )


@given(st.lists(st.integers(0, 99), min_size=1, max_size=60))
@settings(deadline=None, database=None)
def test_knapsack_values_match_reference_recurrence(prices):
    prices, expected = [0, *prices], [0]
    for capacity in range(1, len(prices)):
        expected.append(
            max(
                prices[length] + expected[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
    assert knapsack_values(np.array(prices, np.float32)).tolist() == expected


@given(HISTOGRAMS)
@settings(deadline=None, database=None)
def test_relaxation_and_plan_cover_each_piece_exactly_once(counts):
    histogram = np.array([0, *counts])
    relaxation = solve_relaxation(histogram)
    plan = plan_sequences(histogram)
    assert all(
        sum(lengths) <= len(counts) for lengths in [*relaxation.sequences, *plan]
    )
    assert count_pieces_by_length(
        relaxation.sequences, len(histogram)
    ) == pytest.approx(histogram)
    assert count_pieces_by_length(plan, len(histogram)).tolist() == histogram.tolist()


def brute_force_min_sequences(lengths, capacity, loads=()):
    """Return the minimum number of sequences by trying every assignment of pieces to sequences."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = [
        (*loads[:i], load + first, *loads[i + 1 :]) for i, load in enumerate(loads)
    ]
    return min(
        brute_force_min_sequences(rest, capacity, new_loads)
        for new_loads in [*placements, (*loads, first)]
        if max(new_loads) <= capacity
    )


@given(st.lists(st.integers(1, 30), max_size=7))
@settings(deadline=None, database=None)
def test_optimum_is_between_lower_bound_and_plan_size(lengths):
    histogram = np.bincount(np.array(lengths, int), minlength=31)
    optimum = brute_force_min_sequences(lengths, 30)
    assert (
        solve_relaxation(histogram).lower_bound - 1e-4
        <= optimum
        <= sum(plan_sequences(histogram).values())
    )


def test_dual_bound_is_tight_when_token_count_bound_is_loose():
    lengths = np.random.default_rng(0).normal(150, 15, 50_000).astype(int)
    histogram = np.bincount(lengths, minlength=513)
    relaxation = solve_relaxation(histogram)
    n_sequences = sum(round_solution(relaxation.sequences, histogram).values())
    assert (
        1.05 * lengths.sum() / 512
        < relaxation.lower_bound
        <= n_sequences
        < 1.01 * relaxation.lower_bound
    )


def test_linear_program_finds_optimum_missed_by_best_fit():
    histogram = np.bincount(
        [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, minlength=101
    )
    assert sum(round_solution({}, histogram).values()) == 1100
    assert sum(plan_sequences(histogram).values()) == 900


def test_realistic_document_lengths_pack_with_minimal_waste():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 50_000).astype(int) % 2048 + 1
    assert (
        sum(plan_sequences(np.bincount(lengths, minlength=2049)).values())
        <= math.ceil(lengths.sum() / 2048) + 3
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = np.random.default_rng(0)
    sizes = [1, 31, 32, 33, 64, 3000, *rng.integers(1, 40, 200)]
    rows = [
        (doc_id, rng.integers(0, 70_000, size).astype(TOKEN_DTYPE).tobytes())
        for doc_id, size in enumerate(sizes)
    ]
    rows += [rows[9], (None, rows[8][1]), (900, b""), (901, None)]
    pieces_df = split_into_pieces(
        create_literal_table(spark, rows, "doc_id bigint, ids binary").repartition(3),
        32,
    )
    assigned_df = assign_sequences(
        pieces_df.selectExpr(
            "*", "'mine' AS rank", "'mine' AS row", "'mine' AS offset"
        ),
        32,
    )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(assigned_df).collect()
    }

    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
            row.rank,
        )
        for row in assigned_df.collect()
    ]
    splits = [
        (doc_id, ids, offset)
        for doc_id, ids in rows
        for offset in range(0, len(ids or b""), 128)
    ]
    expected = [
        (doc_id, offset // 128, offset // 4, ids[offset : offset + 128], "mine")
        for doc_id, ids, offset in splits
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    length_counts = Counter(len(ids) // 4 for ids in sequences.values())
    n_tokens = sum(len(ids or b"") for _, ids in rows) // 4
    assert (
        max(length_counts) == 32
        and sum(length_counts.elements()) == n_tokens
        and len(sequences) <= math.ceil(n_tokens / 32) + 1
    )


def test_splits_very_large_document_without_losing_tokens(spark):
    large_doc_df = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(repeat('abcd', 8000001 + id) AS binary) AS ids"
    )
    totals_df = split_into_pieces(large_doc_df.repartition(2), 2048).selectExpr(
        "count(*)", "sum(length)", "max(start + length)"
    )
    assert totals_df.first() == (3907, 8_000_001, 8_000_001)


def test_assign_sequences_handles_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id bigint, piece int, length bigint"
    assert assign_sequences(create_literal_table(spark, [], schema), 8).isEmpty()
    with pytest.raises(ValueError, match="3 piece"):
        assign_sequences(
            create_literal_table(
                spark, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)], schema
            ),
            8,
        )
