"""Tests for the sequence network: numerical correctness, training, reproducibility and resuming from checkpoints."""

import threading
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelens.models import network_training
from ridelens.models.layers import (
    MERGED_UNITS,
    WEIGHT_COUNT,
    backward,
    forward,
    infer,
    pad_sequences,
    sequences,
    split_layers,
)
from ridelens.models.network import Network
from ridelens.models.network_training import NetworkSettings, train_network
from ridelens.sources.versions import VersionedFolder
from tests.planted import FIRST_TRIP_ID

SHORT_TRAINING_SETTINGS = NetworkSettings(epochs=2)


def test_network_has_1345_weights():
    assert WEIGHT_COUNT == 1345


def test_sequences_from_sliced_batch_are_left_padded():
    steps = pa.array([[9.0] * 16, [1.0] * 16 + [2.0] * 16, [3.0] * 3200]).slice(1)
    first, second = pad_sequences(sequences(steps))[:, 0].tolist()
    assert (first, second) == ([0] * 198 + [1, 2], [3] * 200)


def test_trimming_shared_padding_does_not_affect_inference():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, WEIGHT_COUNT)
    full_trip = rng.normal(size=3200)
    for length in range(1, 201):
        trip = rng.normal(0, 0.1, length * 16)
        assert infer(weights, [trip])[0][0] == pytest.approx(
            infer(weights, [trip, full_trip])[0][0], abs=1e-12
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.2, WEIGHT_COUNT)
    trips = rng.normal(size=(3, 16, 200))
    labels = np.array([0, 1, 1])
    trips[0, :, :150] = 0
    dropout_mask = (rng.random((3, MERGED_UNITS, 1)) > 0.2) / 0.8

    def loss(params):
        logits = forward(split_layers(params), trips, dropout_mask).logits.ravel()
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradient = np.zeros(WEIGHT_COUNT)
    backward(split_layers(weights), trips, labels, dropout_mask, split_layers(gradient))
    numerical_grad = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-7
        for delta in 1e-7 * np.eye(WEIGHT_COUNT)
    ]
    assert gradient == pytest.approx(numerical_grad, abs=1e-7)


def test_weights_round_trip_and_invalid_tables_are_rejected(spark, planted_inputs):
    network = Network(np.random.default_rng(0).normal(size=WEIGHT_COUNT))
    weights_df = network.to_table(spark)
    assert (Network.from_table(weights_df).weights == network.weights).all()
    with pytest.raises(ValueError, match="lacks weights in layer.* b2"):
        Network.from_table(weights_df.filter("layer <> 'b2' OR tap < 2"))
    with pytest.raises(ValueError, match="repeated"):
        Network.from_table(weights_df.union(weights_df))
    with pytest.raises(ValueError, match="no final layer"):
        Network.from_table(weights_df.filter("layer <> 'final'")).score(planted_inputs)


def test_reported_metrics_match_returned_network_on_each_split(planted_inputs):
    result = train_network(planted_inputs, SHORT_TRAINING_SETTINGS)
    true_class_prob = F.when(F.col("label") == 1, F.col("prediction")).otherwise(
        1 - F.col("prediction")
    )
    splits = result.network.score(planted_inputs).groupBy(
        F.col("bookingid") >= FIRST_TRIP_ID + 319
    )
    train, holdout = sorted(
        splits.agg(
            F.avg(-F.log(true_class_prob)), F.avg((true_class_prob > 0.5).cast("int"))
        ).collect()
    )
    assert result.epochs[-1] == pytest.approx((*train[1:], *holdout[1:]), abs=1e-5)


def test_epoch_evaluation_runs_concurrently_with_next_epoch(
    planted_inputs, monkeypatch
):
    def with_barrier(method):
        def wrapper(trainer, state, *completed_epochs):
            if completed_epochs != (0,):
                barrier.wait()
            return method(trainer, state, *completed_epochs)

        return wrapper

    barrier_releases = []
    barrier = threading.Barrier(2, lambda: barrier_releases.append(True), timeout=60)
    for name in ("run_epoch", "measure"):
        method = getattr(network_training._Trainer, name)
        monkeypatch.setattr(network_training._Trainer, name, with_barrier(method))
    assert (
        len(train_network(planted_inputs, SHORT_TRAINING_SETTINGS).epochs)
        == len(barrier_releases)
        == 2
    )


def test_holdout_labels_and_partitioning_do_not_affect_weights(planted_inputs):
    flipped_label = F.when(
        F.col("bookingid") >= FIRST_TRIP_ID + 319, 1 - F.col("label")
    ).otherwise(F.col("label"))
    modified_df = planted_inputs.withColumn("label", flipped_label).repartition(
        3, "speed_max"
    )
    assert (
        train_network(modified_df, SHORT_TRAINING_SETTINGS).network.weights
        == train_network(planted_inputs, SHORT_TRAINING_SETTINGS).network.weights
    ).all()


def test_resuming_from_checkpoint_matches_uninterrupted_training(
    spark, planted_inputs, tmp_path
):
    longer_settings = replace(SHORT_TRAINING_SETTINGS, epochs=4)
    path = str(tmp_path)
    train_network(planted_inputs, SHORT_TRAINING_SETTINGS, path)
    resumed = train_network(planted_inputs, longer_settings, path)
    uninterrupted = train_network(planted_inputs, longer_settings)
    assert resumed.epochs == uninterrupted.epochs
    assert (resumed.network.weights == uninterrupted.network.weights).all()
    assert len(VersionedFolder(spark, path).history()) == 4

    reversed_df = planted_inputs.withColumn("steps", F.reverse("steps"))
    assert (
        train_network(reversed_df, SHORT_TRAINING_SETTINGS, path).epochs
        != resumed.epochs[:2]
    )


def test_optimiser_uses_settings_regardless_of_dataset_size(planted_inputs):
    for num_trips in (10, 10**9):
        trainer = network_training._Trainer(
            planted_inputs,
            num_trips,
            replace(SHORT_TRAINING_SETTINGS, shards=3, averages_per_epoch=2),
        )
        assert (trainer.shards.rdd.getNumPartitions(), trainer.legs) == (3, 2)
        trainer.shards.unpersist()


def test_max_train_rows_is_applied_before_holdout_split(planted_inputs):
    result = train_network(planted_inputs, NetworkSettings(epochs=1, max_train_rows=50))
    assert (result.fit_trips, result.holdout_trips) == (40, 10)


def test_only_infinite_inputs_are_replaced():
    last_step = pad_sequences([np.array([1e30, -np.inf, np.inf, *[0] * 13])])[0, :3, -1]
    assert last_step.tolist() == [1e30, -1e18, 1e18]


def test_training_is_skipped_for_single_trip(planted_inputs, caplog):
    result = train_network(planted_inputs.filter(F.col("bookingid") == FIRST_TRIP_ID))
    assert (result.fit_trips, result.holdout_trips, result.epochs) == (0, 1, [])
    assert "too few labelled trips" in caplog.text
