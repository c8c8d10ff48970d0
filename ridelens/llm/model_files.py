"""Save and load document models, so a model fitted once can score later crawls.

A model is stored as one NumPy archive on any storage the session can access. It contains the model's arrays and a
JSON `header` with the model kind and remaining metadata. Nothing is pickled, so loading executes no code. Terms
and subword pieces may end in the middle of a multi-byte character, so they are hex-encoded.
"""

import io
import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from ridelens.llm.label_model import LabelModel
from ridelens.llm.language_id import LanguageModel
from ridelens.llm.quality_classifier import QualityClassifier, QualitySettings
from ridelens.llm.toxicity import ToxicityClassifier
from ridelens.llm.toxicity_voters import VoterEnsemble
from ridelens.sources.storage import Location

DocumentModel = QualityClassifier | ToxicityClassifier | LanguageModel


def save_document_model(spark: SparkSession, model: DocumentModel, path: str) -> None:
    """Write a fitted model to a new file. Fails if the file already exists."""
    header, arrays = _parts(model)
    archive = io.BytesIO()
    np.savez_compressed(archive, header=json.dumps(header).encode(), **arrays)
    Location(spark, path).create(archive.getvalue())


def load_document_model(spark: SparkSession, path: str) -> DocumentModel:
    """Load a saved model. It produces exactly the same scores as the original."""
    arrays = dict(
        np.load(io.BytesIO(Location(spark, path).read_bytes()), allow_pickle=False)
    )
    match json.loads(arrays.pop("header", np.bytes_("{}")).item()):
        case {"kind": "quality", "settings": settings}:
            settings["character_ngrams"] = tuple(settings["character_ngrams"])
            return QualityClassifier(QualitySettings(**settings), **arrays)
        case {"kind": "language", "pieces": pieces, "languages": languages}:
            return LanguageModel(
                tuple(map(bytes.fromhex, pieces)), tuple(languages), **arrays
            )
        case {"kind": "toxicity", "lexicons": encoded, "patterns": patterns}:
            lexicons = {
                name: [(size, bytes.fromhex(term)) for size, term in terms]
                for name, terms in encoded.items()
            }
            weights = arrays.pop("weights")
            return ToxicityClassifier(
                VoterEnsemble(lexicons, patterns), LabelModel(**arrays), weights
            )
    raise ValueError(f"{path} holds no document model")


def _parts(model: DocumentModel) -> tuple[dict, dict[str, np.ndarray]]:
    match model:
        case QualityClassifier(settings, embeddings, output):
            return {"kind": "quality", "settings": asdict(settings)}, {
                "embeddings": embeddings,
                "output": output,
            }
        case LanguageModel(pieces, languages, probabilities):
            header = {
                "kind": "language",
                "pieces": [piece.hex() for piece in pieces],
                "languages": languages,
            }
            return header, {"probabilities": probabilities}
        case ToxicityClassifier(ensemble, label_model, weights):
            encoded = {
                name: [(size, term.hex()) for size, term in terms]
                for name, terms in ensemble.lexicons.items()
            }
            header = {
                "kind": "toxicity",
                "lexicons": encoded,
                "patterns": ensemble.patterns,
            }
            return header, {"weights": weights, **asdict(label_model)}
    raise TypeError(f"a {type(model).__name__} is not a document model")
