"""The three model types that predict the probability that a trip is unsafe from its raw readings."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame

from ridelens.models.forest import Forest, ForestSettings
from ridelens.models.inputs import handle_invalid, build_trip_inputs
from ridelens.models.network import EMBEDDING_FEATURES, Network
from ridelens.models.network_training import NetworkSettings, train_network
from ridelens.operators.features import TRIP_FEATURES, select_features
from ridelens.operators.joins import label_trips
from ridelens.schema import PREDICTION, TRIP_ID
from ridelens.sources.storage import checkpoint


class NotFittedError(RuntimeError):
    """A model was used before it was fitted or loaded."""


@dataclass(frozen=True)
class TripModel(ABC):
    """Base class for trip models. Models are immutable: `fit` returns a fitted copy.

    `features` selects the forest's features by list or by name pattern, and `invalid` sets how null
    or infinite values are handled. `state_path` makes network training resumable.
    """

    name: ClassVar[str]
    tag: ClassVar[str]
    has_forest: ClassVar[bool] = False
    has_network: ClassVar[bool] = False

    features: str | Sequence[str] | None = None
    invalid: str = "zero"
    forest_settings: ForestSettings = ForestSettings()
    network_settings: NetworkSettings = NetworkSettings()
    state_path: str | None = None
    forest: Forest | None = None
    network: Network | None = None

    def fit(self, readings: DataFrame, labels: DataFrame) -> Self:
        """Fit on raw readings and raw labels, excluding unlabelled trips."""
        return self.fit_trips(checkpoint(label_trips(self.inputs(readings), labels)))

    def predict(self, readings: DataFrame) -> DataFrame:
        """Return one `prediction` per trip in the raw readings."""
        return (
            self.require_fitted()
            .score_trips(self.inputs(readings))
            .select(TRIP_ID, PREDICTION)
        )

    def inputs(self, readings: DataFrame) -> DataFrame:
        """Build the per-trip input for `fit_trips` and `score_trips`, so jobs that call both can reuse it."""
        return build_trip_inputs(
            readings, features=self.has_forest, steps=self.has_network
        )

    def require_fitted(self) -> Self:
        """Return the model, or raise `NotFittedError` if a required component is missing."""
        if (self.has_forest and self.forest is None) or (
            self.has_network and self.network is None
        ):
            raise NotFittedError(
                f"this {self.name} model has been neither fitted nor loaded"
            )
        return self

    @abstractmethod
    def fit_trips(self, labelled_df: DataFrame) -> Self:
        """Fit on the labelled, checkpointed output of `inputs`."""

    @abstractmethod
    def score_trips(self, trips: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add the prediction column to the output of `inputs`."""

    def _grow_forest(
        self, labelled_df: DataFrame, available_cols: Sequence[str]
    ) -> Forest:
        feature_cols = select_features(available_cols, self.features)
        return Forest.fit(
            handle_invalid(labelled_df, feature_cols, self.invalid),
            feature_cols,
            self.forest_settings,
        )

    def _apply_forest(self, trips: DataFrame, output_col: str) -> DataFrame:
        return self.forest.score(
            handle_invalid(trips, self.forest.features, self.invalid), output_col
        )

    def _train_network(self, labelled_df: DataFrame) -> Network:
        return train_network(
            labelled_df, self.network_settings, self.state_path
        ).network


@dataclass(frozen=True)
class ForestModel(TripModel):
    """A random forest on the 18 trip features."""

    name = "rf"
    tag = "aggregation_v0"
    has_forest = True

    def fit_trips(self, labelled_df: DataFrame) -> Self:
        return replace(self, forest=self._grow_forest(labelled_df, TRIP_FEATURES))

    def score_trips(self, trips: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        return self.require_fitted()._apply_forest(trips, output_col)


@dataclass(frozen=True)
class NetworkModel(TripModel):
    """A convolutional network on the trip's last 200 readings."""

    name = "cnn"
    tag = "cnn-v0"
    has_network = True

    def fit_trips(self, labelled_df: DataFrame) -> Self:
        return replace(self, network=self._train_network(labelled_df))

    def score_trips(self, trips: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        return self.require_fitted().network.score(trips, output_col)


@dataclass(frozen=True)
class StackModel(TripModel):
    """A random forest on the trip features and the frozen network's embedding.

    `include_key` adds the trip id as a candidate feature; the forest can only learn from it how ids were assigned.
    """

    name = "cnn-rf-stack"
    tag = "cnn-rf-v0"
    has_forest = True
    has_network = True

    forest_settings: ForestSettings = ForestSettings(trees=200)
    include_key: bool = False

    def fit_trips(self, labelled_df: DataFrame) -> Self:
        return self.fit_on_network(labelled_df, self._train_network(labelled_df))

    def fit_on_network(self, labelled_df: DataFrame, network: Network) -> Self:
        """Fit only the forest, on top of a pretrained network."""
        available_cols = [
            *([TRIP_ID] if self.include_key else []),
            *TRIP_FEATURES,
            *EMBEDDING_FEATURES,
        ]
        embedded_df = checkpoint(network.embed_as_features(labelled_df))
        return replace(
            self, network=network, forest=self._grow_forest(embedded_df, available_cols)
        )

    def score_trips(self, trips: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        return self._apply_forest(
            self.require_fitted().network.embed_as_features(trips), output_col
        )


MODEL_CLASSES: dict[str, type[TripModel]] = {
    model_cls.name: model_cls for model_cls in (ForestModel, NetworkModel, StackModel)
}


def get_model_class(name: str) -> type[TripModel]:
    """Return the model class for a command-line model type name."""
    if name not in MODEL_CLASSES:
        raise ValueError(
            f"unknown model type {name!r}; choose from {', '.join(MODEL_CLASSES)}"
        )
    return MODEL_CLASSES[name]
