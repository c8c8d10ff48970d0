"""Tests for the label model, using voters of known accuracy, and for the classifier's holdout accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm.label_model import LabelModel
from ridelens.llm.toxicity import ToxicityClassifier
from ridelens.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    VoterEnsemble,
    mine_lexicons,
    parse_lexicons,
)
from ridelens.sources.tables import create_literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    to_sorted_tuples,
    generate_words,
)

# Synthetic toxic vocabulary: the lexicons cover "aa" but not the invented language "bb".
TOXIC_WORDS_BY_LANGUAGE = {
    "aa": ["idiot", "Vile", "vermin!", "jerk"],
    "bb": ["grolkum", "grolkat", "snarp", "wubbix"],
}


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(60_000) < 0.3
    votes = np.array([1, 1, 1, 0, 0, 1, 1, 1])
    hit_rates = np.array([0.7, 0.6, 0.5, 0.8, 0.6, 0.5])
    error_rates = np.array([0.02, 0.05, 0.1, 0.1, 0.2, 0.3])
    fired = rng.random((len(y_true), 6)) < np.where(
        y_true[:, None] == votes[:6], hit_rates, error_rates
    )
    noisy_copies = fired[:, 5:] ^ (rng.random((len(y_true), 2)) < 0.02)
    fired = np.hstack([fired, noisy_copies])
    patterns, counts = np.unique(fired, axis=0, return_counts=True)
    model = LabelModel.fit(votes, patterns, counts, np.full(len(counts), np.nan))

    assert model.accuracies() == pytest.approx(
        [(y_true[fired[:, i]] == votes[i]).mean() for i in range(8)], abs=0.03
    )
    is_correlated = model.correlations()[1:] > 0.9
    assert (
        is_correlated.sum() == 2
        and is_correlated[:4].sum() == 0
        and (model.parents[1:][is_correlated] >= 5).all()
    )
    majority_vote = fired @ (2 * votes - 1) > 0
    assert ((model.posterior(fired) > 0.5) == y_true).mean() > (
        majority_vote == y_true
    ).mean() + 0.05


def test_voters_match_whole_words_stems_and_phrases():
    ensemble = VoterEnsemble(
        parse_lexicons(LEXICONS) | {"stems": [(5, b"grolk")]}, PATTERNS
    )
    cases = {
        None: {"no_hits"},
        "an idiotic scrap of grol": {"no_hits"},
        "“Idiot!”": {"name_calling", "stray_hits"},
        "grolk, GROLKUM": {"stems", "stems_repeated", "dense_hits"},
        "Shut up, vile jerk": {
            "dismissal",
            "contempt",
            "name_calling",
            "many_hits",
            "dense_hits",
        },
        "filth " + "word " * 900 + "crap": {"dehumanising", "profanity", "stray_hits"},
    }
    _, fired, _ = ensemble.read(pa.array(list(cases)))
    assert [set(np.array(ensemble.names)[row]) for row in fired] == list(cases.values())


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents in two languages, every fifth one toxic, and labels for the first 400."""
    rng, rows = random.Random(0), []
    for i in range(600):
        language = ["aa", "bb"][i % 2]
        words = generate_words(rng, rng.randint(30, 300), language)
        words += rng.choices(
            TOXIC_WORDS_BY_LANGUAGE[language],
            k=rng.randint(2, 5) if i % 5 == 0 else i % 37 == 0,
        )
        rows.append((i, " ".join(rng.sample(words, len(words)))))
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    return make_documents_df(spark, rows), create_literal_table(
        spark, labels, "doc_id bigint, toxic int"
    )


@pytest.fixture(scope="module")
def model(corpus):
    return ToxicityClassifier.fit(*corpus)


def test_detects_holdout_toxicity_in_both_languages_and_ignores_isolated_words(
    corpus, model
):
    rows = model.score(corpus[0].filter("doc_id >= 400")).collect()
    assert [row.predicted for row in rows] == [int(row.doc_id % 5 == 0) for row in rows]


def test_model_is_unchanged_when_patterns_exceed_fetch_limit(
    corpus, model, monkeypatch
):
    monkeypatch.setattr("ridelens.llm.toxicity.MAX_FETCHED_PATTERNS", 3)
    refitted = ToxicityClassifier.fit(*corpus)
    assert refitted.label_model.accuracies() == pytest.approx(
        model.label_model.accuracies(), abs=1e-6
    )
    assert np.allclose(refitted.weights, model.weights, atol=1e-4)


def test_report_includes_accuracy_for_every_voter(spark, model):
    report = {row.voter: row for row in model.voter_report(spark).collect()}
    assert list(report) == model.panel.names
    assert report["dense_hits"].accuracy > 0.95 and report["no_hits"].accuracy > 0.95


def test_fit_without_labels_uses_default_lexicons(corpus):
    known_language_df = corpus[0].filter("doc_id % 2 = 0 AND doc_id % 37 > 0")
    rows = ToxicityClassifier.fit(corpus[0]).score(known_language_df).collect()
    assert [row.predicted for row in rows] == [int(row.doc_id % 5 == 0) for row in rows]


def test_toxic_near_duplicates_do_not_add_benign_words_to_mined_lexicons(spark, corpus):
    rng = random.Random(1)
    original = generate_words(rng, 150, "cc") + TOXIC_WORDS_BY_LANGUAGE["bb"]
    duplicates = [
        (1000 + i, " ".join(apply_random_edits(rng, original, i % 4)), 1)
        for i in range(200)
    ]
    labelled_df = corpus[0].join(corpus[1], "doc_id").toDF("doc_id", "text", "label")
    mined_terms = set().union(
        *mine_lexicons(
            labelled_df.union(
                create_literal_table(spark, duplicates, labelled_df.schema)
            )
        ).values()
    )
    assert {(0, b"snarp"), (5, b"grolk")} <= mined_terms
    assert all(
        term.decode(errors="ignore")
        in " ".join(
            TOXIC_WORDS_BY_LANGUAGE["aa"] + TOXIC_WORDS_BY_LANGUAGE["bb"]
        ).lower()
        for _, term in mined_terms
    )


def test_edge_case_rows_are_non_toxic_and_keep_their_columns(odd_docs, model):
    for classifier in (model, ToxicityClassifier.fit(odd_docs)):
        assert [
            0 <= row.score < 0.5 for row in classifier.score(odd_docs).collect()
        ] == [True] * len(EDGE_CASE_ROWS)
    assert to_sorted_tuples(model.drop_toxic(odd_docs).collect()) == to_sorted_tuples(
        odd_docs.collect()
    )


def test_model_fitted_on_empty_input_predicts_non_toxic(corpus, no_docs, model):
    empty_model = ToxicityClassifier.fit(no_docs, corpus[1])
    assert empty_model.score(corpus[0]).select(
        "score", "predicted"
    ).distinct().collect() == [(0.0, 0)]
    assert model.score(no_docs).isEmpty()
