"""Test that results are unchanged when all executor state is lost mid-job."""

import pytest

from ridelens.models import network_training
from ridelens.models.network_training import NetworkSettings, train_network
from ridelens.plans import (
    evaluation,
    evaluation_sql,
    files,
    files_sql,
    trips,
    trips_sql,
)
from tests.support import assert_matches_sql, simulate_executor_loss


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(trips.trip_features, trips_sql.TRIP_FEATURES, id="sliced windows"),
        pytest.param(
            evaluation.roc_curve, evaluation_sql.ROC_CURVE, id="running totals"
        ),
        pytest.param(
            files.prediction_csv_export, files_sql.PREDICTION_LINES, id="line numbers"
        ),
    ],
)
def test_result_is_recomputed_after_executor_loss(
    spark, awkward_folder, tiny_slices, query, sql
):
    result_df = query(spark, awkward_folder)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, awkward_folder, sql)


def test_training_produces_same_weights_after_executor_loss(
    spark, planted_inputs, monkeypatch
):
    baseline = train_network(planted_inputs, NetworkSettings(epochs=3))
    monkeypatch.setattr(
        network_training._EpochCheckpointStore,
        "keep",
        lambda *_: simulate_executor_loss(spark),
    )
    recovered = train_network(planted_inputs, NetworkSettings(epochs=3))
    assert (recovered.network.weights == baseline.network.weights).all()
