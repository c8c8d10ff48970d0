"""Tests for tokenisation, exact window matching, rebatching and distributed lookups."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.llm import words as words_module
from ridelens.llm.arrays import distinct, to_numpy, segment_sums
from ridelens.llm.documents import rebatch_by_bytes, deduplicate_by_id, total_text_bytes
from ridelens.llm.lookups import LookupRequest, distributed_lookup
from ridelens.llm.words import WordCache, Words, letter_like
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_overlapping_texts,
)
from tests.support import get_physical_plan

TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x1c\u00a0\x00", max_size=30), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    assert words.strings().to_pylist() == [
        b" " + word for tokens in expected for word in tokens
    ]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]


def test_letter_like_splits_on_non_ascii_punctuation_and_symbols():
    words = Words.of(pa.array(["«été» it’s 4ever—日本。語🙂ok"]), letter_like)
    assert bytes(words.data).decode().split() == [
        "été",
        "it",
        "s",
        "ever",
        "日本",
        "語",
        "ok",
    ]


@given(TEXTS, st.integers(1, 5), st.booleans())
@settings(deadline=None, database=None)
def test_first_equal_returns_first_occurrence_of_each_window(
    texts, width, within_texts
):
    words = Words.of(pa.array(texts, pa.string()))
    starts, text_indices = words.windows(width)
    tokens = words.strings().to_pylist()
    windows = [
        (within_texts and text_idx, tokens[start : start + width])
        for start, text_idx in zip(starts, text_indices)
    ]
    actual = words.first_equal(starts, width, text_indices if within_texts else None)
    assert actual.tolist() == [windows.index(window) for window in windows]


def test_hash_collisions_do_not_cause_false_window_matches(monkeypatch):
    original_hash = words_module.hash_spans
    monkeypatch.setattr(
        words_module,
        "hash_spans",
        lambda *args: original_hash(*args) * np.uint64(args[-1] > 0),
    )
    words = Words.of(pa.array(["a b c a b d"]))
    assert words.first_equal(words.windows(2)[0], 2).tolist() == [0, 1, 2, 0, 4]


def test_word_cache_reuses_results_and_is_correct_when_full():
    cache_misses = []

    def reverse(words):
        cache_misses.extend(words.to_pylist())
        return pc.binary_reverse(words)

    cache = WordCache(reverse, max_bytes=40)
    for batch in ([b"ab", b""], [b"cd", b"ab"], [], [b"", b"cd"]):
        assert cache(pa.array(batch, pa.large_binary())).to_pylist() == [
            word[::-1] for word in batch
        ]
    assert Counter(cache_misses) == {b"ab": 1, b"": 1, b"cd": 2}


def test_rebatching_preserves_rows_and_is_independent_of_input_batch_size():
    table = pa.table(
        {"text": ["x" * size for size in (10, 500, 0, 36, 36, 36, 900, 5)] + [None]}
    )
    for batch_size in (1, 4, 100):
        batches = list(rebatch_by_bytes(table.to_batches(batch_size), 200))
        assert [len(batch) for batch in batches] == [2, 3, 2, 2]
        assert pa.Table.from_batches(batches) == table


def test_deduplication_keeps_max_text_per_id(odd_docs):
    deduplicated_df = deduplicate_by_id(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == sorted(
        {doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id}.items()
    )


def test_batched_lookup_matches_responses_to_requests_and_builds_each_request_once(
    spark, many_blocks
):
    texts = generate_overlapping_texts()
    rows_requested = spark.sparkContext.accumulator(0)

    def build_request(block):
        rows_requested.add(len(block))
        words = Words.of(block["text"])
        return LookupRequest(
            pa.table({"word": words.hashes()}),
            words.hashes(),
            [block, pa.table({"offset": words.offsets})],
        )

    def count_words(bucket):
        _, inverse = distinct(to_numpy(bucket["word"]))
        return pa.table({"uses": np.bincount(inverse)[inverse]})

    def sum_per_doc(responses, block, offsets):
        return block["doc_id"], segment_sums(
            to_numpy(responses["uses"]), to_numpy(offsets["offset"])
        )

    docs = make_documents_df(spark, enumerate(texts))
    result_df = distributed_lookup(
        docs,
        build_request,
        count_words,
        sum_per_doc,
        "doc_id bigint, uses bigint",
        total_text_bytes(docs),
    )
    word_counts = Counter(word for text in texts for word in text.split())
    assert dict(result_df.collect()) == {
        i: sum(word_counts[word] for word in text.split())
        for i, text in enumerate(texts)
    }
    assert rows_requested.value == len(texts)
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(result_df)
