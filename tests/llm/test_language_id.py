"""Tests for language ID: the forward algorithm against brute-force segmentation, and held-out accuracy."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelens.llm.language_id import LanguageModel, Lattice, PieceTrie, read_pieces
from ridelens.llm.tokens import resolve_tokenizer_path
from ridelens.sources.tables import create_literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, generate_words

PIECES = (b" ", b" a", b"a", b"ab", b"abab", b"b", b"ba", b"bbba")
WORDS = [b" abab", b"a", b" bbbab", b"ababab", b"bb"]


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[piece_id]) :])
    ]


def test_likelihoods_and_expected_counts_sum_over_all_segmentations():
    weights = np.random.default_rng(0).random((len(PIECES), 2))
    lattice = Lattice(pa.array(WORDS), PieceTrie(PIECES))
    likelihoods = np.array(
        [
            sum(
                weights[piece_ids].prod(axis=0)
                for piece_ids in enumerate_segmentations(word)
            )
            for word in WORDS
        ]
    )
    assert lattice.likelihoods(weights) == pytest.approx(likelihoods)

    languages = np.array([0, 1, 1, 0, 1])
    word_counts = np.array([3, 1, 2, 5, 1])
    expected = np.zeros(weights.shape)
    for word, likelihood, language, count in zip(
        WORDS, likelihoods, languages, word_counts
    ):
        for piece_ids in enumerate_segmentations(word):
            np.add.at(
                expected[:, language],
                piece_ids,
                count * weights[piece_ids, language].prod() / likelihood[language],
            )
    assert lattice.expected_uses(weights, languages, word_counts) == pytest.approx(
        expected
    )


def make_samples_df(spark, seed, words):
    rng = random.Random(seed)
    rows = [
        (" ".join(generate_words(rng, words, language)).capitalize(), language)
        for language in [*SYLLABLES] * 40
    ]
    return create_literal_table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model(spark, pieces):
    invalid_df = create_literal_table(
        spark,
        [(None, "aa"), ("12 !", "digits"), ("unknown", None)],
        "text string, lang string",
    )
    return LanguageModel.fit(
        make_samples_df(spark, 0, words=30).union(invalid_df), pieces
    )


def test_fit_learns_distribution_for_each_language_with_words(model):
    assert model.languages == tuple(SYLLABLES)
    assert model.probabilities.min() > 0 and model.probabilities.sum(
        axis=0
    ) == pytest.approx(1)


def test_identifies_language_of_short_held_out_texts(spark, model):
    rows = model.predict(make_samples_df(spark, 1, words=4)).collect()
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in rows)


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(odd_docs, model):
    rows = model.predict(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letters = any(char.isalpha() for char in row.text or "")
        assert (
            row.lang_pred in (SYLLABLES if has_letters else ["und"])
            and row["a.b"] == "mine"
        )
        assert 1 / 3 <= row.score <= 1 or math.isclose(row.score, has_letters / 3)


def test_empty_training_set_predicts_undetermined(no_docs, odd_docs, pieces, model):
    empty_model = LanguageModel.fit(no_docs.withColumn("lang", F.lit("aa")), pieces)
    assert empty_model.predict(odd_docs).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0.0)]
    assert model.predict(no_docs).isEmpty()
