"""Data-parallel training of the sequence network.

The trips stay on the executors, in cached shards. In each round every shard runs Adam over its own
trips, starting from the shared weights, and the results are averaged (McMahan et al., 2017,
"Communication-Efficient Learning of Deep Networks from Decentralized Data"). A task depends only on
its shard, the weights and the seed, so a failed task can be retried safely. Shards compute in float32.
"""

import json
import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.draws import uniform
from ridelens.models.inputs import STEPS, sample_training_rows
from ridelens.models.layers import (
    MERGED_UNITS,
    WEIGHT_COUNT,
    backward,
    infer,
    pad_sequences,
    sequences,
    split_layers,
)
from ridelens.models.network import Network
from ridelens.operators.ranking import is_among_smallest
from ridelens.schema import LABEL, TRIP_ID
from ridelens.session import run_concurrently
from ridelens.sources.storage import Location
from ridelens.sources.tables import create_literal_table
from ridelens.sources.versions import publish, get_published_folder

log = logging.getLogger(__name__)

# Standard Adam decay rates (beta1, beta2) and the epsilon that prevents division by zero.
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
EPSILON = 1e-7


@dataclass(frozen=True)
class NetworkSettings:
    """Training hyperparameters, used for datasets of any size.

    Training stops early after `patience` consecutive epochs without better training accuracy. The `shards` train in
    parallel and are averaged `averages_per_epoch` times, each returning 16 kB. Averaging reduces update noise, so
    the default learning rate is higher than Adam's usual one. The gradient norm is clipped to `max_gradient`;
    otherwise a timestamp that jumps to a billion seconds would stall Adam. Larger datasets are sampled down to
    `max_train_rows` trips by a hash of the id; raise `shards` and `averages_per_epoch` along with that limit.
    """

    epochs: int = 50
    patience: int = 3
    batch_size: int = 4
    learning_rate: float = 0.003
    max_gradient: float = 5.0
    dropout: float = 0.2
    holdout: float = 0.2
    shards: int = 4
    averages_per_epoch: int = 1
    seed: int = 0
    max_train_rows: int = 100_000


class EpochMetrics(NamedTuple):
    """Mean cross-entropy loss and accuracy at the end of an epoch, evaluated without dropout."""

    fit_loss: float
    fit_accuracy: float
    holdout_loss: float | None
    holdout_accuracy: float | None


@dataclass(frozen=True)
class TrainingResult:
    """A trained network with its learning curve."""

    network: Network
    fit_trips: int
    holdout_trips: int
    epochs: list[EpochMetrics]
    settings: NetworkSettings

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per configured epoch; epochs skipped by early stopping have null metrics."""
        completed = [(True, *metrics) for metrics in self.epochs]
        skipped = [(False, None, None, None, None)] * (
            self.settings.epochs - len(completed)
        )
        rows = [
            (epoch, self.fit_trips, self.holdout_trips, *rest)
            for epoch, rest in enumerate(completed + skipped, start=1)
        ]
        metrics_ddl = ", ".join(f"{name} double" for name in EpochMetrics._fields)
        return create_literal_table(
            spark,
            rows,
            f"epoch int, fit_trips bigint, holdout_trips bigint, ran boolean, {metrics_ddl}",
        )


def train_network(
    labelled_df: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    state_path: str | None = None,
) -> TrainingResult:
    """Train a new network on trips with a label and `STEPS`.

    The trips with the highest ids are held out for evaluation. With `state_path`, each completed
    epoch is checkpointed there, and a later call on the same trips resumes from the latest checkpoint.
    """
    labelled_df, _ = sample_training_rows(
        labelled_df, TRIP_ID, settings.max_train_rows, settings.seed
    )
    train_fraction = 1 - Fraction(str(settings.holdout))
    is_train = is_among_smallest(
        labelled_df,
        F.col(TRIP_ID).cast("bigint"),
        lambda count: math.floor(train_fraction * count),
    )
    trips = labelled_df.select(
        TRIP_ID, LABEL, F.col(STEPS).cast("array<float>"), is_train.alias("learned")
    )
    stats_df = trips.agg(
        F.count_if(is_train),
        F.count_if(~is_train),
        F.bit_xor(F.xxhash64(TRIP_ID, LABEL, STEPS)),
    )
    fit_trips, holdout_trips, checksum = stats_df.first()
    if not fit_trips:
        log.warning(
            "there are too few labelled trips to learn from; the network gives every trip even odds"
        )
        return TrainingResult(
            Network(np.zeros(WEIGHT_COUNT)), fit_trips, holdout_trips, [], settings
        )
    checkpoints = _EpochCheckpointStore(
        labelled_df.sparkSession,
        state_path,
        {**asdict(settings), "epochs": None, "trips": checksum},
    )
    state, history = checkpoints.last() or (_initial_state(settings.seed), [])

    trainer = _Trainer(trips, fit_trips, settings)
    try:
        if not _should_stop(history, settings):
            next_state = trainer.run_epoch(state, len(history))
        while not _should_stop(history, settings):
            # Steps within a shard are sequential, so other cores evaluate this epoch while the next one trains.
            state = next_state
            jobs = partial(trainer.run_epoch, state, len(history) + 1), partial(
                trainer.measure, state[0]
            )
            next_state, metrics = run_concurrently(
                labelled_df.sparkSession, lambda job: job(), jobs
            )
            history.append(metrics)
            checkpoints.keep(state, history)
            log.info("epoch %d: %s", len(history), metrics)
    finally:
        trainer.shards.unpersist()
    return TrainingResult(
        Network(state[0]), fit_trips, holdout_trips, history, settings
    )


def _initial_state(seed: int) -> np.ndarray:
    """Return Glorot-uniform weights (Glorot and Bengio, 2010) stacked with Adam's two zeroed moments."""
    state = np.zeros((3, WEIGHT_COUNT))
    rng = np.random.default_rng(seed)
    for layer in split_layers(state[0]).values():
        kernel_size, in_channels, out_channels = layer.kernel.shape
        limit = math.sqrt(6 / (kernel_size * (in_channels + out_channels)))
        layer.kernel[:] = rng.uniform(-limit, limit, layer.kernel.shape)
    return state


def _should_stop(history: list[EpochMetrics], settings: NetworkSettings) -> bool:
    accuracies = [metrics.fit_accuracy for metrics in history]
    epochs_since_best = (
        len(accuracies) - 1 - accuracies.index(max(accuracies)) if accuracies else 0
    )
    return len(history) >= settings.epochs or epochs_since_best >= settings.patience


class _Trainer:
    """Caches the trips in shards and runs the Spark training and evaluation jobs over them."""

    def __init__(self, trips: DataFrame, fit_trips: int, settings: NetworkSettings):
        self.settings = settings
        self.legs = settings.averages_per_epoch
        self.steps_per_leg = math.ceil(
            fit_trips / (settings.shards * self.legs * settings.batch_size)
        )
        assigned_df = trips.withColumn(
            "leg", F.floor(uniform(settings.seed, "leg") * self.legs)
        )
        self.shards = (
            assigned_df.repartition(settings.shards, TRIP_ID)
            .sortWithinPartitions("leg", TRIP_ID)
            .persist()
        )

    def run_epoch(self, state: np.ndarray, completed_epochs: int) -> np.ndarray:
        """Train for one epoch, averaging the shards after each round (`leg`), and return the new state."""
        for round_idx in range(self.legs):
            task = _ShardPass(
                state,
                (completed_epochs * self.legs + round_idx) * self.steps_per_leg,
                self.settings,
            )
            trips = (
                self.shards.filter(F.col("leg") == round_idx)
                if self.legs > 1
                else self.shards
            )
            results = trips.mapInArrow(
                task.run, "state binary, learned bigint"
            ).collect()
            states = np.array(
                [
                    np.frombuffer(row.state, np.float32).reshape(state.shape)
                    for row in results
                ]
            )
            if any(train_counts := [float(row.learned) for row in results]):
                state = np.average(states, axis=0, weights=train_counts)
        return state

    def measure(self, weights: np.ndarray) -> EpochMetrics:
        """Evaluate the weights on the training and holdout sets."""
        results = self.shards.mapInArrow(
            partial(_evaluate_shard, weights.astype(np.float32)), "sums binary"
        ).collect()
        sums = np.sum(
            [np.frombuffer(row.sums).reshape(2, 3) for row in results], axis=0
        )
        train, holdout = (
            (loss / n, correct / n) if n else (None, None)
            for n, loss, correct in sums.tolist()
        )
        return EpochMetrics(*train, *holdout)


def _evaluate_shard(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's trip count, total loss and correct prediction count for the training and holdout sets."""
    sums = np.zeros((2, 3))
    for trips, labels, is_train in map(_unpack_batch, batches):
        _, logits = infer(weights, trips)
        loss = np.logaddexp(0, logits) - labels * logits
        correct = (logits > 0) == labels
        sums += np.array([is_train, ~is_train]) @ np.column_stack(
            [np.ones(len(labels)), loss, correct]
        )
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _unpack_batch(
    batch: pa.RecordBatch,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    labels = batch[LABEL].to_numpy().astype(np.float32)
    is_train = batch["learned"].to_numpy(zero_copy_only=False)
    return sequences(batch[STEPS]), labels, is_train


class _ShardPass(NamedTuple):
    """A task that trains on one shard for one round, starting from `state`."""

    state: np.ndarray
    steps_before: int
    settings: NetworkSettings

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the shard's updated state and the number of trips it trained on."""
        state = self.state.astype(np.float32)
        step = self.steps_before
        count = 0
        gradient = np.zeros_like(state[0])
        layers = split_layers(state[0])
        gradient_layers = split_layers(gradient)
        batch_size = self.settings.batch_size
        dropout = self.settings.dropout
        rng = np.random.default_rng(
            [self.settings.seed, self.steps_before, TaskContext.get().partitionId()]
        )
        for trips, labels, is_train in map(_unpack_batch, batches):
            indices = rng.permutation(np.flatnonzero(is_train))
            dropout_mask = (
                rng.random((len(indices), MERGED_UNITS, 1)) >= dropout
            ) / np.float32(1 - dropout)
            trips, labels, count = (
                [trips[i] for i in indices],
                labels[indices],
                count + len(indices),
            )
            for start in range(0, len(indices), batch_size):
                minibatch = slice(start, start + batch_size)
                backward(
                    layers,
                    pad_sequences(trips[minibatch]),
                    labels[minibatch],
                    dropout_mask[minibatch],
                    gradient_layers,
                )
                step += 1
                self._adam_step(state, gradient, step)
        yield pa.record_batch({"state": [state.tobytes()], "learned": [count]})

    def _adam_step(self, state: np.ndarray, gradient: np.ndarray, step: int) -> None:
        weights, first_moment, second_moment = state
        gradient /= max(1.0, np.linalg.norm(gradient) / self.settings.max_gradient)
        first_moment += (1 - FIRST_DECAY) * (gradient - first_moment)
        second_moment += (1 - SECOND_DECAY) * (gradient * gradient - second_moment)
        step_size = (
            self.settings.learning_rate
            * math.sqrt(1 - SECOND_DECAY**step)
            / (1 - FIRST_DECAY**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + EPSILON)


class _EpochCheckpointStore(NamedTuple):
    """Stores one checkpoint version per completed epoch of a training run. Does nothing without a path."""

    spark: SparkSession
    path: str | None
    run: dict

    def keep(self, state: np.ndarray, history: list[EpochMetrics]) -> None:
        if self.path:
            payload = json.dumps(
                {"run": self.run, "state": state.tolist(), "epochs": history}
            ).encode()
            publish(
                self.spark,
                self.path,
                lambda folder: Location(self.spark, f"{folder}/epoch.json").create(
                    payload
                ),
            )

    def last(self) -> tuple[np.ndarray, list[EpochMetrics]] | None:
        folder = self.path and get_published_folder(self.spark, self.path)
        if not folder:
            return None
        payload = json.loads(Location(self.spark, f"{folder}/epoch.json").read_bytes())
        if payload["run"] != self.run:
            log.warning(
                "%s holds a run on other trips or settings; training afresh", self.path
            )
            return None
        return np.array(payload["state"]), [
            EpochMetrics(*metrics) for metrics in payload["epochs"]
        ]
