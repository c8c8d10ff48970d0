"""Save/load round-trip tests for document models."""

import random

import numpy as np
import pytest

from ridelens.llm.language_id import LanguageModel
from ridelens.llm.model_files import load_document_model, save_document_model
from ridelens.llm.quality_classifier import QualityClassifier, QualitySettings
from ridelens.llm.toxicity import ToxicityClassifier
from ridelens.sources.tables import create_literal_table
from tests.llm.corpora import to_sorted_tuples, generate_words

PIECES = (*(bytes([byte]) for byte in range(256)), b"th", b"sch")
MODEL_CASES = {
    "quality": (
        lambda docs: QualityClassifier.fit(
            docs, docs, settings=QualitySettings(bucket_bits=10)
        ),
        "score",
    ),
    "toxicity": (lambda docs: ToxicityClassifier.fit(docs), "score"),
    "language": (lambda docs: LanguageModel.fit(docs, PIECES, rounds=1), "predict"),
}


@pytest.fixture(scope="module")
def docs(spark):
    # Synthetic data: two artificial languages, with insults in every fifth text.
    rng, rows = random.Random(0), []
    for doc_id in range(40):
        language = ["aa", "bb"][doc_id % 2]
        words = generate_words(rng, 3, language) + ["crétin", "shut up", "idiot"] * (
            doc_id % 5 == 0
        )
        rows.append((doc_id, " ".join(words), language, doc_id % 2))
    return create_literal_table(
        spark, rows, "doc_id bigint, text string, lang string, quality int"
    ).coalesce(1)


@pytest.mark.parametrize(("fit", "method"), MODEL_CASES.values(), ids=MODEL_CASES)
def test_loaded_model_scores_match_original(spark, docs, tmp_path, fit, method):
    model = fit(docs)
    path = str(tmp_path / "model.npz")
    save_document_model(spark, model, path)
    before, after = (
        getattr(instance, method)(docs).collect()
        for instance in (model, load_document_model(spark, path))
    )
    assert (
        to_sorted_tuples(before) == to_sorted_tuples(after)
        and len({row.score for row in before}) > 1
    )
    with pytest.raises(Exception, match="already exists"):
        save_document_model(spark, model, path)


def test_rejects_non_model_objects_and_archives(spark, tmp_path):
    np.savez(tmp_path / "other.npz", weights=np.zeros(3))
    with pytest.raises(ValueError, match="no document model"):
        load_document_model(spark, str(tmp_path / "other.npz"))
    with pytest.raises(TypeError, match="not a document model"):
        save_document_model(spark, "text", str(tmp_path / "model.npz"))
