"""Model persistence: one or more model bundles stored in three plain Parquet tables.

`saved_models` lists each bundle's name, type tag and forest features; `forest_nodes` and
`network_weights` hold the components. Nothing is pickled, so loading a model executes no code.
"""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridelens.models.forest import NODE_SCHEMA, Forest
from ridelens.models.network import WEIGHT_SCHEMA, Network
from ridelens.models.trip_models import MODEL_CLASSES, TripModel, get_model_class
from ridelens.sources.tables import create_literal_table
from ridelens.sources.versions import publish_tables, get_published_folder

log = logging.getLogger(__name__)

ANY_KIND = "any"
KINDS_BY_TAG = {model_cls.tag: model_cls for model_cls in MODEL_CLASSES.values()}

BUNDLE_SCHEMA = "model_type string, features array<string>"
TABLE_SCHEMAS = {
    "saved_models": BUNDLE_SCHEMA,
    "forest_nodes": NODE_SCHEMA,
    "network_weights": WEIGHT_SCHEMA,
}

STATUS_OK = "ok"
LOAD_ERRORS = {
    "missing_tag": ValueError,
    "mismatched_tag": ValueError,
    "unknown_tag": NotImplementedError,
    "no_parts": ValueError,
}


def get_tag_status(loader: str) -> Column:
    """Validate a bundle's tag for `loader` ('any' or a model type name), giving 'ok' or a `LOAD_ERRORS` key."""
    tag = F.col("model_type")
    if loader == ANY_KIND:
        return (
            F.when(tag.isNull(), "missing_tag")
            .when(tag.isin(*KINDS_BY_TAG), STATUS_OK)
            .otherwise("unknown_tag")
        )
    return F.when(tag == get_model_class(loader).tag, STATUS_OK).otherwise(
        "mismatched_tag"
    )


def save_model(spark: SparkSession, model: TripModel, path: str) -> None:
    """Publish a fitted model at `path` under its model type name, replacing any previous version."""
    forest = model.require_fitted().forest
    network = model.network
    tables = {
        "saved_models": create_literal_table(
            spark, [(model.tag, list(forest.features if forest else ()))], BUNDLE_SCHEMA
        ),
        "forest_nodes": (
            forest.nodes if forest else create_literal_table(spark, [], NODE_SCHEMA)
        ),
        "network_weights": (
            network.to_table(spark)
            if network
            else create_literal_table(spark, [], WEIGHT_SCHEMA)
        ),
    }
    name = F.lit(model.name).alias("model_name")
    publish_tables(
        spark, path, {table: df.select(name, "*") for table, df in tables.items()}
    )


class ModelStore:
    """Reads model bundles from the output of `save_model`, or from any folder with the three tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = get_published_folder(spark, path) or path

    def check(self) -> DataFrame:
        """Return the `get_tag_status` result for every combination of bundle and loader."""
        statuses = [
            F.struct(
                F.lit(loader).alias("loader"), get_tag_status(loader).alias("status")
            )
            for loader in (ANY_KIND, *MODEL_CLASSES)
        ]
        return self._table("saved_models").select(
            "model_name", F.inline(F.array(*statuses))
        )

    def load(self, name: str | None = None, loader: str = ANY_KIND) -> TripModel:
        """Load the named bundle, or the only one if no name is given, as the model class for its tag."""
        matches = (
            self._table("saved_models", name)
            .withColumn("status", get_tag_status(loader))
            .take(2)
        )
        if len(matches) != 1:
            raise LookupError(
                f"{self.folder} does not hold exactly one model"
                + (f" named {name!r}" if name else "")
            )
        return self._assemble(matches[0])

    def load_all(self) -> dict[str, TripModel]:
        """Load all valid bundles, keyed by name. Log a warning for each invalid one, or raise if none is valid."""
        nodes_df = self._table("forest_nodes")
        weights_df = self._table("network_weights")
        stored_names_df = (
            nodes_df.select("model_name")
            .union(weights_df.select("model_name"))
            .distinct()
        )
        status = F.when(
            (get_tag_status(ANY_KIND) == STATUS_OK) & F.isnull("stored"), "no_parts"
        ).otherwise(get_tag_status(ANY_KIND))
        bundles_df = self._table("saved_models").join(
            stored_names_df.withColumn("stored", F.lit(True)), "model_name", "left"
        )
        bundles = sorted(bundles_df.withColumn("status", status).collect())
        models = {
            bundle.model_name: self._assemble(bundle)
            for bundle in bundles
            if bundle.status == STATUS_OK
        }
        errors = [
            _build_load_error(bundle)
            for bundle in bundles
            if bundle.status != STATUS_OK
        ]
        if not models:
            raise errors[0] if errors else LookupError(f"{self.folder} holds no model")
        for error in errors:
            log.warning("%s", error)
        return models

    def _assemble(self, bundle: Row) -> TripModel:
        if bundle.status != STATUS_OK:
            raise _build_load_error(bundle)
        model_cls = KINDS_BY_TAG[bundle.model_type]
        name = bundle.model_name
        return model_cls(
            forest=(
                Forest(tuple(bundle.features), self._part("forest_nodes", name))
                if model_cls.has_forest
                else None
            ),
            network=(
                Network.from_table(self._part("network_weights", name))
                if model_cls.has_network
                else None
            ),
        )

    def _part(self, table: str, name: str) -> DataFrame:
        return self._table(table, name).drop("model_name")

    def _table(self, table: str, name: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(f"model_name string, {TABLE_SCHEMAS[table]}")
        df = reader.parquet(f"{self.folder}/{table}.parquet")
        return df if name is None else df.filter(F.col("model_name") == name)


def _build_load_error(bundle: Row) -> Exception:
    reason = f"{bundle.status} (its tag is {bundle.model_type!r})"
    return LOAD_ERRORS[bundle.status](
        f"cannot load model {bundle.model_name!r}: {reason}"
    )
