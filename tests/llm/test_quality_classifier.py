"""Tests for the subword-embedding classifier: held-out accuracy, and scores against the reference formula."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm.quality_classifier import (
    QualityClassifier,
    QualitySettings,
    _build_ngram_bags,
)
from ridelens.llm.training import sample_labels
from ridelens.sources.tables import create_literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_words

LABEL_SCHEMA = "doc_id bigint, quality int"
# Synthetic corruptions that turn prose into low-quality text.
TEXT_CORRUPTIONS = [
    " | ".join,
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[::10] for _ in range(10)),
]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents with every fourth one corrupted, and labels for the first 300."""
    rng = random.Random(0)
    formatters = [
        " ".join if doc_id % 4 else TEXT_CORRUPTIONS[doc_id % 3]
        for doc_id in range(420)
    ]
    rows = enumerate(
        formatter(generate_words(rng, rng.randint(20, 200))) for formatter in formatters
    )
    return make_documents_df(spark, rows), create_literal_table(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus):
    return QualityClassifier.fit(*corpus)


def test_classifies_held_out_documents_correctly(corpus, model):
    rows = model.score(corpus[0].filter("doc_id >= 300")).collect()
    assert [row.predicted for row in rows] == [int(row.doc_id % 4 > 0) for row in rows]


def test_score_matches_softmax_of_per_document_mean_embedding(odd_docs, model):
    rows = model.score(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        ((buckets, weights),) = _build_ngram_bags(
            pa.array([row.text], pa.string()), model.settings
        )
        logits = np.append(weights @ model.embeddings[buckets], 1) @ model.output
        assert row.score == pytest.approx(
            np.exp(logits[1] - np.logaddexp(*logits)), abs=1e-4
        )
        assert (row.predicted, row["a.b"]) == (row.score >= 0.5, "mine")


def test_fit_is_invariant_to_row_order_and_duplicates(corpus, model):
    docs, labels = corpus
    refit_model = QualityClassifier.fit(
        docs.union(docs).repartition(5), labels.union(labels)
    )
    assert (refit_model.embeddings == model.embeddings).all() and (
        refit_model.output == model.output
    ).all()


def test_max_train_rows_limits_training_but_not_scoring(corpus):
    docs, labels = corpus
    settings = replace(QualitySettings(), max_train_rows=40)
    sampled_labels = sample_labels(docs, labels, "quality", 40).toDF(
        "doc_id", "quality"
    )
    capped_model = QualityClassifier.fit(docs, labels, settings=settings)
    assert (
        sampled_labels.count() == 40
        and (
            capped_model.embeddings
            == QualityClassifier.fit(docs, sampled_labels).embeddings
        ).all()
    )
    assert capped_model.score(docs).filter("score BETWEEN 0 AND 1").count() == 420


def test_training_uses_only_valid_labels_of_existing_documents(spark, odd_docs):
    rows = [
        (5, 0),
        (5, 1),
        (-5, None),
        (-5, 2),
        (None, 1),
        (77, 0),
        (EDGE_CASE_ROWS[0][0], 0),
    ]
    labels = create_literal_table(spark, rows, LABEL_SCHEMA)
    assert sorted(sample_labels(odd_docs, labels, "quality", 9).collect()) == [
        (5, 1),
        (EDGE_CASE_ROWS[0][0], 0),
    ]
    predictions = dict(
        QualityClassifier.fit(odd_docs, labels)
        .score(odd_docs)
        .select("text", "predicted")
        .collect()
    )
    assert (predictions["twice the same"], predictions[None], predictions[""]) == (
        1,
        0,
        0,
    )


def test_empty_training_set_yields_neutral_scores(corpus, no_docs, odd_docs, model):
    empty_model = QualityClassifier.fit(no_docs, corpus[1])
    assert empty_model.score(odd_docs).select("score").distinct().collect() == [(0.5,)]
    assert model.score(no_docs).isEmpty()
