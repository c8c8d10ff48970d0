"""A fastText-style quality classifier on subword embeddings, based on Joulin et al., "Bag of Tricks" (2016).

Words, word bigrams and character n-grams are hashed into one embedding table. Each document is represented by
its mean embedding, and a softmax layer classifies it as good or bad. Both layers are trained with SGD.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridelens.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    to_numpy,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    to_binary,
)
from ridelens.llm.documents import (
    ID,
    TEXT,
    annotate,
    rebatch_by_bytes,
    select_id_and_text,
)
from ridelens.llm.training import (
    LABEL,
    gather_sample_texts,
    sample_labels,
    sigmoid,
    with_prediction,
)
from ridelens.llm.words import Words, chain_hashes

NUM_CLASSES = 2
_CHAR_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters, all independent of the dataset size.

    `max_train_rows` caps the number of labelled training documents. They are sampled by id hash, and a single
    task holds their n-gram counts, about 10 kB per document. Scoring covers every document.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    character_ngrams: tuple[int, ...] = (3, 4)
    epochs: int = 5
    learning_rate: float = 0.5
    max_train_rows: int = 6_000
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model: `embeddings` indexed by hash bucket, and an `output` layer whose last row is the bias."""

    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        column: str = "quality",
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityClassifier":
        """Train on the documents labelled 0 or 1 in `column` of `labels`; see `sample_labels`.

        Duplicate ids are resolved by keeping the maximum text. With no training data, every score is 0.5.
        """

        def train_partition(batches):
            bags, targets = [], []
            for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
                bags += _build_ngram_bags(batch[TEXT], settings)
                targets += batch[LABEL].to_pylist()
            yield pa.record_batch(
                {
                    "weights": [
                        weights.tobytes()
                        for weights in _fit_sgd(bags, targets, settings)
                    ]
                }
            )

        train_df = select_id_and_text(docs).join(
            sample_labels(docs, labels, column, settings.max_train_rows), ID
        )
        weights_table = (
            gather_sample_texts(train_df)
            .mapInArrow(train_partition, "weights binary")
            .toArrow()
        )
        if not len(weights_table):
            return cls(settings, *_fit_sgd([], [], settings))
        weights, (_, output_start, _) = from_binary(
            weights_table["weights"], np.float32
        )
        return cls(
            settings,
            weights[:output_start].reshape(-1, settings.dimensions),
            weights[output_start:].reshape(-1, NUM_CLASSES),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1 given the full text, and `predicted`.

        The score depends only on the row's text, and other columns are preserved. A null or blank text maps to
        the zero vector, so its score is determined by the bias.
        """
        # The output layer is linear, so apply it once to the embedding table instead of to each document's mean.
        logit_weights = self.output[:, 1] - self.output[:, 0]
        bucket_logits = docs.sparkSession.sparkContext.broadcast(
            np.append(self.embeddings @ logit_weights[:-1], np.float32(0))
        )
        settings = self.settings
        bias = float(logit_weights[-1])

        def predict_proba(texts):
            logit_sums = np.zeros(len(texts))
            ngram_counts = np.zeros(len(texts))
            for buckets, offsets, ngram_size in _hash_ngrams(texts, settings):
                logit_sums += segment_sums(
                    bucket_logits.value.take(buckets), offsets, np.float64
                )
                ngram_counts += np.maximum(np.diff(offsets) - ngram_size + 1, 0)
            return [sigmoid(logit_sums / np.maximum(ngram_counts, 1) + bias)]

        return with_prediction(
            annotate(docs, predict_proba, "score double", _BLOCK_BYTES)
        )


def _hash_ngrams(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each n-gram type, yield the bucket at every position, the text offsets into those positions, and n.

    An n-gram that would cross the end of its text gets the padding bucket, one past the end of the table.
    """
    bucket_bits = settings.bucket_bits

    def pad_buckets(buckets, offsets, ngram_size):
        padded = np.empty(offsets[-1], np.intp)
        padded[: len(buckets)] = buckets
        pad_sizes = np.minimum(np.diff(offsets), ngram_size - 1)
        padded[concat_ranges(offsets[1:] - pad_sizes, pad_sizes)] = 1 << bucket_bits
        return padded, offsets, ngram_size

    words = Words.of(texts)
    word_hashes = words.hashes()
    yield pad_buckets(
        word_hashes * GOLDEN_RATIO_64 >> 64 - bucket_bits, words.offsets, 1
    )
    # All bigrams of a repeated word share one embedding, so the repetition signal generalises across words.
    bigram_hashes = chain_hashes(word_hashes[:-1], word_hashes[1:]) * (
        word_hashes[:-1] != word_hashes[1:]
    )
    yield pad_buckets(
        bigram_hashes * GOLDEN_RATIO_64 >> 64 - bucket_bits, words.offsets, 2
    )

    normalised_texts = to_binary(words.data, words.bounds[words.offsets]).view(
        pa.large_string()
    )
    offsets = sizes_to_offsets(to_numpy(pc.utf8_length(normalised_texts)))
    code_points = np.frombuffer(str(words.data, "utf-8").encode("utf-32-le"), "<u4")
    rolling_hashes = code_points * _CHAR_HASH_MULTIPLIER
    for ngram_size in range(1, max(settings.character_ngrams, default=0) + 1):
        if ngram_size in settings.character_ngrams:
            yield pad_buckets(rolling_hashes >> 32 - bucket_bits, offsets, ngram_size)
        rolling_hashes = (
            rolling_hashes[:-1] ^ code_points[ngram_size:]
        ) * _CHAR_HASH_MULTIPLIER


def _build_ngram_bags(
    texts: pa.Array, settings: QualitySettings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct n-gram buckets and their relative frequencies."""
    ngrams = _hash_ngrams(texts, settings)
    keys = np.concatenate(
        [
            segment_ids(np.diff(offsets)) << 32 | buckets
            for buckets, offsets, _ in ngrams
        ]
    )
    keys, counts = np.unique(
        keys[keys & 0xFFFFFFFF < 1 << settings.bucket_bits], return_counts=True
    )
    text_indices = keys >> 32
    frequencies = counts / np.bincount(text_indices, counts)[text_indices]
    split_points = np.searchsorted(text_indices, np.arange(1, len(texts)))
    return list(
        zip(
            np.split(keys.astype(np.int32), split_points),
            np.split(frequencies.astype(np.float32), split_points),
        )
    )


def _fit_sgd(
    bags: list, targets: list[int], settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with per-document SGD steps and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    dim = settings.dimensions
    embeddings = np.zeros((1 << settings.bucket_bits, dim), np.float32)
    output = np.vstack(
        [rng.normal(0, dim**-0.5, (dim, NUM_CLASSES)), np.zeros(NUM_CLASSES)]
    ).astype(np.float32)
    # A void-dtype view writes each vector as a single element, which is several times faster.
    embedding_records = embeddings.view(f"V{embeddings.strides[0]}").ravel()
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(settings.epochs)])
    for step, example_index in enumerate(order.tolist()):
        learning_rate = settings.learning_rate * (1 - step / len(order))
        buckets, frequencies = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = np.append(frequencies @ vectors, np.float32(1))
        logits = hidden @ output
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[targets[example_index]] -= 1
        # Divide each update by the squared norm of its input so that long and short texts train at the same rate.
        vectors -= np.outer(
            frequencies,
            output[:-1]
            @ error
            * (learning_rate / max(frequencies @ frequencies, 1e-9)),
        )
        embedding_records.put(buckets, vectors.view(embedding_records.dtype))
        output -= np.outer(hidden, error * (learning_rate / (hidden @ hidden + dim)))
    return embeddings, output
