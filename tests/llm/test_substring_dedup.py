"""Tests for substring deduplication against an in-memory reference that indexes every word window."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm import substring_dedup
from ridelens.llm.substring_dedup import remove_repeated_passages
from ridelens.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_overlapping_texts,
    generate_words,
)


def reference_substring_dedup(rows, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    windows = [
        list(zip(*(words[offset:] for offset in range(window)))) * (doc_id is not None)
        for doc_id, words in tokenized_docs
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(tokenized_docs, windows):
        min_doc_ids |= {
            passage: min(doc_id, min_doc_ids.get(passage, doc_id))
            for passage in doc_windows
        }
    for (doc_id, words), doc_windows in zip(tokenized_docs, windows):
        removed = {
            start + offset
            for start, passage in enumerate(doc_windows)
            if min_doc_ids[passage] < doc_id
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def collect_dedup_results(deduped_df):
    return [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in deduped_df.collect()
    ]


@pytest.mark.parametrize(
    ("window", "sample_share"), [(50, 0.01), (50, 1.0), (7, 0.3), (1, 0.01)]
)
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, many_blocks, monkeypatch, window, sample_share
):
    monkeypatch.setattr(substring_dedup, "SAMPLE_SHARE", sample_share)
    rows = list(
        enumerate(
            [
                *generate_overlapping_texts(),
                "a b " * 100,
                "b a " * 30 + "c " + "a b " * 30,
            ]
        )
    )
    actual = collect_dedup_results(
        remove_repeated_passages(make_documents_df(spark, rows), window)
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_substring_dedup(rows, window)
    )


def test_preserves_remaining_whitespace_and_repeats_within_first_document(spark):
    rows = [
        (1, "a b c x a b c"),
        (2, "\n intro\na  b\nc\tend.\n"),
        (3, "a b"),
        (4, "A b c"),
        (5, "b c x"),
    ]
    texts = dict(
        remove_repeated_passages(make_documents_df(spark, rows), window=3)
        .select("doc_id", "text")
        .collect()
    )
    assert texts == dict(rows) | {2: "\n intro\nend.\n", 5: ""}


def test_preserves_passthrough_columns_for_edge_case_rows(odd_docs):
    deduped_df = remove_repeated_passages(odd_docs, window=1)
    assert deduped_df.columns == [*odd_docs.columns, "n_removed"]
    assert to_sorted_tuples(collect_dedup_results(deduped_df)) == to_sorted_tuples(
        reference_substring_dedup(EDGE_CASE_ROWS, 1)
    )
    assert (
        deduped_df.filter(
            "text IS NULL AND row = 'mine' AND `a.b` = 'mine' AND _block = 'mine'"
        ).count()
        == 2
    )


def test_preserves_passthrough_column_types_and_values(spark):
    extra_columns = [
        "map('k', array(1.5)) AS tags",
        "timestamp'2024-01-02 03:04:05' AS seen",
        "NULL AS void",
        "1.25 AS price",
    ]
    docs = spark.range(2).selectExpr(
        "int(id) AS doc_id", "string(id) AS text", *extra_columns
    )
    deduped_df = remove_repeated_passages(docs).drop("n_words", "n_removed")
    assert deduped_df.dtypes == docs.dtypes and to_sorted_tuples(
        deduped_df.collect()
    ) == to_sorted_tuples(docs.collect())


def test_penalties_prevent_bucket_skew_from_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SAMPLE_SHARE", 0.5)
    rng = random.Random(0)
    boilerplate = generate_words(rng, 40)
    texts = [
        " ".join(generate_words(rng, 20) + boilerplate + generate_words(rng, 20))
        for _ in range(60)
    ]
    penalties = substring_dedup._build_penalty_table(
        *substring_dedup._find_common_phrases(
            make_documents_df(spark, enumerate(texts)), 4
        )
    )
    words = Words.of(pa.array(texts))

    def get_max_bucket_fraction(penalty_table):
        minimisers = substring_dedup._minimisers(words, 50, 4, penalty_table)[
            words.windows(50)[0]
        ]
        return np.unique_counts(minimisers).counts.max() / len(minimisers)

    assert (
        get_max_bucket_fraction(penalties)
        < 0.05
        < 0.3
        < get_max_bucket_fraction(np.zeros_like(penalties))
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()
