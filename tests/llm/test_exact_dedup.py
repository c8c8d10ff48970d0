"""Tests for Grace hash deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from ridelens.llm import exact_dedup
from ridelens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    first_occurrence_indices,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, to_sorted_tuples


def expected_dedup_rows(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


def test_hash_table_resolves_collisions_by_content():
    content = pa.array([b"a", b"b", b"a", b"", b"c", b"b", b""])
    for hashes in ([0] * 7, [15, 15, 15, 31, 0, 15, 31]):
        assert first_occurrence_indices(content, np.array(hashes)).tolist() == [
            0,
            1,
            0,
            3,
            4,
            1,
            3,
        ]


def test_edge_case_rows_match_reference(odd_docs):
    assert to_sorted_tuples(
        find_exact_duplicates(odd_docs).collect()
    ) == to_sorted_tuples(expected_dedup_rows(EDGE_CASE_ROWS))


def test_deduplicates_skewed_group_across_multiple_levels(
    spark, many_blocks, monkeypatch
):
    levels = []
    original_resolve = exact_dedup._resolve
    monkeypatch.setattr(
        exact_dedup,
        "_resolve",
        lambda *args: levels.append(args[1]) or original_resolve(*args),
    )
    rows = [
        (900 - i, f"hot{' ' * (i % 4 + 1)}text" if i % 3 == 0 else f"text\n{i % 401}")
        for i in range(900)
    ]
    rows += [
        (None, "hot\ttext"),
        (1000, " hot text"),
        (1001, "Hot text"),
        (1002, "hot\u00a0text"),
    ]
    result_df = find_exact_duplicates(make_documents_df(spark, rows), bucket_bytes=1200)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        expected_dedup_rows(rows)
    )
    assert max(levels) >= 2


def test_drop_duplicates_preserves_columns_and_keeps_smallest_id(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    null_text_id = EDGE_CASE_ROWS[0][0]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {doc_id for doc_id, _ in EDGE_CASE_ROWS} - {None, null_text_id}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )
