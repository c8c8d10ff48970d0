"""Tests for random forests, the logistic regression stage, and saving and loading the three trip model types."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from ridelens.models.forest import MAX_NODES, NODE_SCHEMA, Forest, ForestSettings
from ridelens.models.inputs import handle_invalid
from ridelens.models.network_training import NetworkSettings
from ridelens.models.store import ModelStore, save_model
from ridelens.models.trip_models import (
    MODEL_CLASSES,
    ForestModel,
    NotFittedError,
    StackModel,
    get_model_class,
)
from ridelens.operators.features import TRIP_FEATURES
from ridelens.plans.evaluation_sql import TOP_SCORES
from ridelens.plans.labels_sql import RESOLVED_LABELS
from ridelens.sources.tables import create_literal_table, read_dataset
from tests.support import assert_same_rows, collect_column

SMALL_FOREST_SETTINGS = ForestSettings(trees=5, min_leaf=20)


def create_trip_features_df(spark, *values):
    return create_literal_table(spark, enumerate(values), "bookingid bigint, x double")


def test_forest_branches_left_at_threshold_and_treats_invalid_values_as_zero(spark):
    stump_nodes = [
        (3, 0, 0, 1.0, 70, 5, 0.0),
        (3, 70, -1, 0.0, -1, -1, 0.2),
        (3, 5, -1, 0.0, -1, -1, 0.8),
    ]
    forest = Forest(
        ("x",),
        create_literal_table(
            spark, [*stump_nodes, (-9, 0, -1, 0.0, -1, -1, 0.4)], NODE_SCHEMA
        ),
    )
    scored_df = forest.score(create_trip_features_df(spark, 1.0, 1.5, None, math.inf))
    assert collect_column(scored_df, "prediction", "bookingid") == pytest.approx(
        [0.3, 0.6, 0.3, 0.3]
    )


def test_forest_over_broadcast_limit_is_scored_in_chunks(
    spark, small_folder, planted_inputs, monkeypatch
):
    def score_with_limit(max_nodes):
        monkeypatch.setattr("ridelens.models.forest.MAX_NODES", max_nodes)
        return (
            ModelStore(spark, small_folder)
            .load("forest")
            .score_trips(planted_inputs.drop("steps"))
            .toArrow()
        )

    assert_same_rows(score_with_limit(3000), score_with_limit(MAX_NODES))
    with pytest.raises(ValueError, match="alone has more"):
        score_with_limit(3)


def test_forest_hyperparameters_are_independent_of_dataset_size(spark, monkeypatch):
    def fake_fit(estimator, train_df):
        fit_calls.append(
            (
                {
                    param.name: value
                    for param, value in estimator.extractParamMap().items()
                },
                train_df.count(),
            )
        )
        raise InterruptedError

    fit_calls = []
    monkeypatch.setattr(RandomForestRegressor, "fit", fake_fit)
    for num_trips in (100, 3_000_000):
        with pytest.raises(InterruptedError):
            Forest.fit(
                spark.range(num_trips).selectExpr(
                    "id AS bookingid", "id % 2 AS label", "id AS x"
                ),
                ["x"],
            )
    (small_params, small_count), (large_params, large_count) = fit_calls
    assert small_params == large_params and small_params["maxDepth"] == 30
    assert (small_count, large_count) == (100, ForestSettings().max_train_rows)


def test_fitted_forest_has_configured_tree_count_and_is_independent_of_partitioning(
    planted_inputs,
):
    forest = Forest.fit(planted_inputs, TRIP_FEATURES, SMALL_FOREST_SETTINGS)
    refitted = Forest.fit(
        planted_inputs.repartition(3), TRIP_FEATURES, SMALL_FOREST_SETTINGS
    )
    assert forest.nodes.filter("node_no = 0").count() == 5
    assert_same_rows(forest.nodes.toArrow(), refitted.nodes.toArrow())


def test_forest_fitted_on_single_class_always_predicts_that_class(planted_inputs):
    forest = Forest.fit(
        planted_inputs.filter("label = 1"), ["speed_max"], SMALL_FOREST_SETTINGS
    )
    assert forest.score(planted_inputs).select("prediction").distinct().collect() == [
        (1.0,)
    ]


def test_policies_for_invalid_features(spark):
    trips = create_trip_features_df(spark, 1.0, None, -math.inf)
    assert [
        handle_invalid(trips, ["x"], policy).count() for policy in ("zero", "skip")
    ] == [3, 1]
    with pytest.raises(Exception, match="trip [12] has a null or infinite feature"):
        handle_invalid(trips, ["x"], "error").collect()


def fit_predict_newton(features, labels, c=0.1):
    design_matrix = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(features.shape[1] + 1)
    is_labelled = ~np.isnan(labels)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        x = design_matrix[is_labelled]
        p = probabilities[is_labelled]
        hessian = np.eye(len(weights)) + c * x.T @ (x * (p * (1 - p))[:, None])
        weights = weights - np.linalg.solve(
            hessian, weights + c * x.T @ (p - labels[is_labelled])
        )
    return probabilities


@pytest.mark.parametrize("kind", MODEL_CLASSES)
def test_save_load_round_trip_preserves_predictions(
    spark, planted_inputs, tmp_path, kind
):
    unfitted = get_model_class(kind)(
        forest_settings=SMALL_FOREST_SETTINGS,
        network_settings=NetworkSettings(epochs=1),
    )
    fitted = unfitted.fit_trips(planted_inputs)
    save_model(spark, fitted, str(tmp_path))
    loaded = ModelStore(spark, str(tmp_path)).load()
    assert type(loaded) is type(fitted)
    before, after = (
        collect_column(model.score_trips(planted_inputs), "prediction", "bookingid")
        for model in (fitted, loaded)
    )
    assert before == after


def test_fit_and_predict_accept_raw_tables_and_feature_regex(spark, planted_folder):
    readings, labels = read_dataset(spark, planted_folder)
    model = ForestModel(
        features="^acceleration_x", forest_settings=SMALL_FOREST_SETTINGS
    ).fit(readings, labels)
    assert model.forest.features == ("acceleration_x_gravity_diff_max",)
    assert [
        round(prob)
        for prob in collect_column(model.predict(readings), "prediction", "bookingid")
    ] == [0, 1] * 200


def test_stack_model_uses_trip_id_as_feature_only_with_include_key(
    spark, small_folder, planted_inputs
):
    network = ModelStore(spark, small_folder).load("stack").network
    models = (
        StackModel(forest_settings=SMALL_FOREST_SETTINGS, include_key=include_key)
        for include_key in (False, True)
    )
    without_key, with_key = (
        model.fit_on_network(planted_inputs, network).forest.features
        for model in models
    )
    assert len(without_key) == 34
    assert with_key == ("bookingid", *without_key)


@pytest.mark.parametrize(
    ("name", "loader", "error", "cause"),
    [
        ("untagged", "any", ValueError, "missing_tag"),
        ("padded_tag", "any", NotImplementedError, "unknown_tag"),
        ("network", "rf", ValueError, "mismatched_tag"),
        ("untagged", "cnn", ValueError, "mismatched_tag"),
        ("absent", "any", LookupError, "absent"),
        (None, "any", LookupError, "exactly one"),
    ],
)
def test_load_raises_descriptive_errors(
    spark, small_folder, name, loader, error, cause
):
    with pytest.raises(error, match=cause):
        ModelStore(spark, small_folder).load(name, loader)


@pytest.mark.parametrize("kind", MODEL_CLASSES.values())
def test_unfitted_model_raises_on_predict_and_save(
    spark, planted_folder, tmp_path, kind
):
    with pytest.raises(NotFittedError):
        kind().predict(read_dataset(spark, planted_folder).readings)
    with pytest.raises(NotFittedError):
        save_model(spark, kind(), str(tmp_path))
