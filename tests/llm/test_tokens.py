"""Tests for per-word and distinct-word-shuffle tokenization against reference tokenizers run on full texts."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ridelens.llm import byte_bpe
from ridelens.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    merge_bytes,
    pretokenize,
    read_ranks,
)
from ridelens.llm.tokens import (
    TOKEN_DTYPE,
    TextEncoder,
    tokenize,
    resolve_tokenizer_path,
)
from ridelens.sources.tables import create_literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_overlapping_texts,
)

EDGE_CASE_TEXT = st.text(
    "aAsét'1. \n\t\r\x1c\x85\u00a0\u1680\u2003\u3000\u0301Σ日", max_size=25
)


def unpack_token_ids(ids):
    return np.frombuffer(ids, TOKEN_DTYPE).tolist()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    """Return the tokenizer path, a reference function that encodes a full text, and the per-word encoder."""
    path = resolve_tokenizer_path(request.param)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return (
        path,
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
        TextEncoder(tokenizer.to_str()),
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def by_tiktoken(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@given(st.lists(st.none() | EDGE_CASE_TEXT, min_size=1, max_size=4))
@example(["a\n\n", "b"])
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    _, reference_encode, encoder = vocabulary
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.by_word
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_encode(text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = TextEncoder(json.dumps(config))
    text = "one\ntwo"
    assert not encoder.by_word
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == Tokenizer.from_str(json.dumps(config)).encode(text).ids
    )


def test_tokenizes_edge_case_rows_and_appends_end_token(odd_docs, vocabulary):
    path, reference_encode, _ = vocabulary
    actual = [
        (row.doc_id, unpack_token_ids(row.ids))
        for row in tokenize(odd_docs, path, end_id=2).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, [*reference_encode(text), 2]) for doc_id, text in EDGE_CASE_ROWS
    )


def test_resolve_tokenizer_path_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")


@given(
    st.text("aeinstéя日", min_size=1, max_size=60)
    | st.text("ab", min_size=1, max_size=200)
)
@settings(deadline=None, database=None, max_examples=300)
def test_merge_bytes_matches_tiktoken(ranks, by_tiktoken, word):
    assert merge_bytes(word.encode(), ranks) == by_tiktoken(word)


def test_pretokenize_matches_tiktoken_across_code_points():
    # Every byte can merge with a preceding "q", so the ids reveal whether a character is in that letter's pre-token.
    tokens = [
        prefix + bytes([byte]) for prefix in (b"", b"q", b"7") for byte in range(256)
    ]
    merge_ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=merge_ranks, special_tokens={}
    )
    for start in [*range(0, 0xD800, 64), *range(0xE000, 0x40000, 64)]:
        text = "".join(
            f"q{chr(code_point)}7{chr(code_point)}"
            for code_point in range(start, start + 64)
        )
        ids = [
            token
            for word in pretokenize(text)
            for token in merge_bytes(word.encode(), merge_ranks)
        ]
        assert ids == encoding.encode_ordinary(text), hex(start)


def test_edge_case_rows_round_trip(odd_docs, ranks, by_tiktoken):
    rows = decode_ids(encode_texts(odd_docs, ranks), ranks).collect()
    actual = [
        (row.doc_id, unpack_token_ids(row.ids), bytes(row.decoded).decode(), row["a.b"])
        for row in rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, by_tiktoken(text), text or "", "mine")
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_each_distinct_word_is_encoded_once_across_blocks(
    spark, many_blocks, ranks, by_tiktoken, monkeypatch
):
    texts = [" " + " ".join(text.split()) for text in generate_overlapping_texts()]
    merge_calls = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        byte_bpe, "merge_bytes", lambda *args: merge_calls.add(1) or merge_bytes(*args)
    )
    rows = encode_texts(make_documents_df(spark, enumerate(texts)), ranks).collect()
    assert {row.doc_id: unpack_token_ids(row.ids) for row in rows} == dict(
        enumerate(map(by_tiktoken, texts))
    )
    assert merge_calls.value == len(
        {word for text in texts for word in text.split() or [""]}
    )


def test_handles_blank_texts_and_empty_input(spark, no_docs, ranks):
    blank_df = make_documents_df(spark, [(1, None), (2, "")])
    assert [row.ids for row in encode_texts(blank_df, ranks).collect()] == [b""] * 2
    assert decode_ids(encode_texts(no_docs, ranks), ranks).isEmpty()


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark, ranks):
    assert (
        decode_ids(create_literal_table(spark, [(None,)], "ids binary"), ranks)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException, match="id 70000 is not in the vocabulary"):
        decode_ids(
            create_literal_table(
                spark, [(np.array([5, 70_000], TOKEN_DTYPE).tobytes(),)], "ids binary"
            ),
            ranks,
        ).collect()
