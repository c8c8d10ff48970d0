"""Toxicity classification with weak supervision.

Lexicons and regex patterns act as labelling functions (voters) on every document. A `LabelModel` estimates the
voters' accuracies and correlations from their votes over the whole corpus, and converts each document's votes
into a toxicity probability. A linear classifier is trained on these soft labels. It also uses bag-of-words
features, so it can rank documents on which the voters agree or abstain.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.arrays import (
    from_binary,
    to_numpy,
    sizes_to_offsets,
    segment_sums,
    to_binary,
)
from ridelens.llm.documents import (
    ID,
    TEXT,
    annotate,
    rebatch_by_bytes,
    select_id_and_text,
    map_blocks,
)
from ridelens.llm.label_model import LabelModel, ExpectedCountsFn
from ridelens.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    VoterEnsemble,
    mine_lexicons,
    parse_lexicons,
)
from ridelens.llm.training import (
    LABEL,
    sample_by_id_hash,
    gather_sample_texts,
    sample_labels,
    sigmoid,
    with_prediction,
)
from ridelens.sources.storage import staged
from ridelens.sources.tables import create_literal_table

WORD_BUCKETS = 1 << 18
# Collect up to this many distinct vote patterns to the driver once; above it, aggregate on executors each iteration.
MAX_FETCHED_PATTERNS = 50_000

_NUM_ITERATIONS = 15
_L2_PENALTY = 0.1
# Each document's word features sum to this value, which controls the effective regularisation of their weights.
_WORD_FEATURE_SCALE = 3.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Voter definitions and training sample limits. Vote counting and scoring cover all documents.

    Up to `max_labelled_rows` ground-truth labels are used to mine lexicons and anchor the label model. The classifier
    is fitted in a single task to the posterior labels of `max_train_rows` documents. Both are sampled by id hash.
    """

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    max_labelled_rows: int = 20_000
    max_train_rows: int = 6_000


@dataclass(frozen=True)
class ToxicityClassifier:
    """A voter ensemble, its label model, and linear `weights`: one per word bucket, then one per dense feature."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        column: str = "toxic",
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityClassifier":
        """Train on documents, optionally using `labels` with a 0 or 1 in `column`; see `sample_labels`.

        Without labels, only the configured lexicons and patterns vote. Votes are counted for every row, including
        duplicates and rows with a null id. With no training documents, the classifier predicts non-toxic for all rows.
        """
        docs = select_id_and_text(docs)
        if labels is None:
            labels = create_literal_table(
                docs.sparkSession, [], f"{ID} bigint, {column} int"
            )
        sampled_labels_df = sample_labels(
            docs, labels, column, settings.max_labelled_rows
        )
        ensemble = VoterEnsemble(
            parse_lexicons(settings.lexicons)
            | mine_lexicons(docs.join(sampled_labels_df, ID)),
            settings.patterns,
        )
        label_model = _fit_label_model(
            docs.join(sampled_labels_df, ID, "left"), ensemble
        )

        def train_partition(batches):
            batch_features = [
                _extract_features(batch[TEXT], ensemble)
                for batch in rebatch_by_bytes(batches)
            ]
            if batch_features:
                dense_features, buckets, word_counts, vote_matrix = map(
                    np.concatenate, zip(*batch_features)
                )
                yield pa.record_batch(
                    {
                        "weight": _fit_logistic(
                            dense_features,
                            buckets,
                            word_counts,
                            label_model.posterior(vote_matrix),
                        )
                    }
                )

        train_df = docs.join(
            sample_by_id_hash(docs.select(ID).distinct(), settings.max_train_rows), ID
        )
        weights_table = (
            gather_sample_texts(train_df)
            .mapInArrow(train_partition, "weight double")
            .toArrow()
        )
        return cls(ensemble, label_model, to_numpy(weights_table["weight"]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full text is toxic, and `predicted`.

        The score depends only on the row's text, and other columns are preserved. A null text is treated as empty.
        """
        if not len(self.weights):
            return with_prediction(docs.withColumn("score", F.lit(0.0)))
        ensemble = self.panel
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_proba(texts):
            dense_features, buckets, word_counts, _ = _extract_features(texts, ensemble)
            return [
                sigmoid(
                    dense_features @ weights.value[WORD_BUCKETS:]
                    + _word_logits(weights.value, buckets, word_counts)
                )
            ]

        return with_prediction(annotate(docs, predict_proba, "score double"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows predicted toxic, preserving the input schema."""
        scored_df = self.score(docs.select(TEXT, F.struct("*").alias("row")))
        return scored_df.filter("predicted = 0").select("row.*")

    def voter_report(self, spark: SparkSession) -> DataFrame:
        """Return one row per voter with its vote, estimated accuracy, parent voter and correlation with that parent."""
        model, names = self.label_model, self.panel.names
        parents = [names[parent] for parent in model.parents]
        rows = zip(
            names,
            model.votes.tolist(),
            model.accuracies().tolist(),
            parents,
            model.correlations().tolist(),
        )
        schema = "voter string, vote int, accuracy double, depends_on string, correlation double"
        return create_literal_table(spark, rows, schema)


def _fit_label_model(docs: DataFrame, ensemble: VoterEnsemble) -> LabelModel:
    """Count rows by vote pattern and label, and fit the label model to those counts."""
    num_voters = len(ensemble.names)

    def compute_votes(batch):
        packed = np.packbits(ensemble.read(batch[TEXT])[1], axis=1)
        return (
            to_binary(packed.ravel(), np.arange(len(batch) + 1) * packed.shape[1]),
            batch[LABEL],
        )

    votes_df = map_blocks(
        docs.select(TEXT, LABEL), compute_votes, f"votes binary, {LABEL} double"
    )
    with staged(votes_df.groupBy("votes", LABEL).count()) as patterns_df:
        patterns = patterns_df.limit(MAX_FETCHED_PATTERNS + 1).toArrow()
        if len(patterns) > MAX_FETCHED_PATTERNS:
            return LabelModel.fit_in_parts(
                ensemble.votes,
                lambda counts_fn: _sum_expected_counts(
                    patterns_df, counts_fn, num_voters
                ),
            )
    patterns = patterns.sort_by([("votes", "ascending"), (LABEL, "ascending")])
    return LabelModel.fit(ensemble.votes, *_unpack_vote_patterns(patterns, num_voters))


def _sum_expected_counts(
    patterns_df: DataFrame, counts_fn: ExpectedCountsFn, num_voters: int
) -> np.ndarray:
    """Sum the expected counts over all vote patterns. The result size depends only on the number of voters."""

    def compute_partial_counts(batch):
        expected_counts = counts_fn(*_unpack_vote_patterns(batch, num_voters))
        return np.arange(len(expected_counts)), expected_counts

    partial_counts_df = map_blocks(
        patterns_df, compute_partial_counts, "cell bigint, mass double", column="votes"
    )
    return to_numpy(
        partial_counts_df.groupBy("cell")
        .agg(F.sum("mass").alias("mass"))
        .toArrow()
        .sort_by("cell")["mass"]
    )


def _unpack_vote_patterns(
    patterns: pa.Table | pa.RecordBatch, num_voters: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pattern's boolean votes, row count and label (NaN if unlabelled)."""
    vote_matrix = np.unpackbits(
        from_binary(patterns["votes"])[0].reshape(-1, (num_voters + 7) // 8),
        axis=1,
        count=num_voters,
    )
    return (
        vote_matrix.astype(bool),
        to_numpy(patterns["count"]),
        to_numpy(patterns[LABEL].fill_null(np.nan)),
    )


def _extract_features(
    texts: pa.Array, ensemble: VoterEnsemble
) -> tuple[np.ndarray, ...]:
    """Return the dense feature matrix, the hash bucket of every word, the word count per text, and the vote matrix."""
    words, vote_matrix, hit_counts = ensemble.read(texts)
    dense_features = np.column_stack(
        [
            np.ones(len(texts)),
            vote_matrix,
            np.log1p(hit_counts),
            np.sqrt(hit_counts / np.maximum(words.counts, 1)),
        ]
    )
    return (
        dense_features,
        (words.hashes() % WORD_BUCKETS).astype(np.int32),
        words.counts,
        vote_matrix,
    )


def _word_logits(
    weights: np.ndarray, buckets: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    return (
        segment_sums(weights.take(buckets), sizes_to_offsets(word_counts), np.float64)
        * _WORD_FEATURE_SCALE
        / np.maximum(word_counts, 1)
    )


def _fit_logistic(
    dense_features: np.ndarray,
    buckets: np.ndarray,
    word_counts: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Fit L2-regularised logistic regression to soft targets.

    Each iteration takes a Newton step for the dense weights, then a diagonal step for the word weights.
    """
    word_weights = np.zeros(WORD_BUCKETS)
    dense_weights = np.zeros(dense_features.shape[1])

    def sum_by_bucket(values):
        return np.bincount(
            buckets,
            np.repeat(
                values * _WORD_FEATURE_SCALE / np.maximum(word_counts, 1), word_counts
            ),
            WORD_BUCKETS,
        )

    # An upper bound on the curvature for each word weight, so its update cannot overshoot.
    curvature_bound = (
        sum_by_bucket(np.full(len(word_counts), _WORD_FEATURE_SCALE / 4)) + _L2_PENALTY
    )
    for _ in range(_NUM_ITERATIONS):
        word_logits = _word_logits(word_weights, buckets, word_counts)
        probs = sigmoid(dense_features @ dense_weights + word_logits)
        hessian = (
            dense_features.T * (probs * (1 - probs))
        ) @ dense_features + _L2_PENALTY * np.eye(len(dense_weights))
        step = np.linalg.solve(
            hessian, dense_features.T @ (probs - targets) + _L2_PENALTY * dense_weights
        )
        dense_weights -= step / max(1, np.abs(dense_features @ step).max() / 4)
        probs = sigmoid(dense_features @ dense_weights + word_logits)
        word_weights -= (
            sum_by_bucket(probs - targets) + _L2_PENALTY * word_weights
        ) / curvature_bound
    return np.concatenate([word_weights, dense_weights])
