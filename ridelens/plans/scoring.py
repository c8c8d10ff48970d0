"""Queries that run inference with the models saved in a folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.analysis.reasons import explain_predictions
from ridelens.jobs.incremental import IncrementalTripTable
from ridelens.jobs.predict import predict
from ridelens.models.inputs import build_trip_inputs
from ridelens.models.network import EMBEDDING, EMBEDDING_FEATURES
from ridelens.models.store import ModelStore
from ridelens.models.trip_models import ForestModel, NetworkModel, StackModel, TripModel
from ridelens.operators.features import TRIP_FEATURES
from ridelens.operators.ranking import with_rank
from ridelens.plans.files import materialize_data_folder
from ridelens.schema import PREDICTION, ROW_NO, TRIP_ID
from ridelens.sources.delivery import FEATURES
from ridelens.sources.predictions import (
    export_predictions,
    read_exported_predictions,
    read_predictions,
)
from ridelens.sources.storage import create_scratch_folder
from ridelens.sources.tables import read_table

# Expected model class for each production model bundle.
SAVED_MODEL_CLASSES = {
    "forest": ForestModel,
    "network": NetworkModel,
    "stack": StackModel,
}


def load_saved_model(spark: SparkSession, folder: str, name: str) -> TripModel:
    """Load a model listed in `SAVED_MODEL_CLASSES`, rejecting it if its type tag does not match."""
    return ModelStore(spark, folder).load(name, SAVED_MODEL_CLASSES[name].name)


def saved_model_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report which saved model bundles are compatible with each loader."""
    return ModelStore(spark, folder).check()


def forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every trip with the saved random forest."""
    return load_saved_model(spark, folder, "forest").predict(
        read_table(spark, folder, "readings")
    )


def network_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every trip with the saved sequence network."""
    return load_saved_model(spark, folder, "network").predict(
        read_table(spark, folder, "readings")
    )


def stack_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every trip with the saved stacked model (network and random forest)."""
    return load_saved_model(spark, folder, "stack").predict(
        read_table(spark, folder, "readings")
    )


def trip_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trip's 16-dimensional embedding with the stacked model's frozen network."""
    trips = build_trip_inputs(read_table(spark, folder, "readings"), features=False)
    return (
        load_saved_model(spark, folder, "stack")
        .network.embed(trips)
        .select(TRIP_ID, EMBEDDING)
    )


def stack_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip features and embedding columns used as input to the stacked model's forest."""
    trips = build_trip_inputs(read_table(spark, folder, "readings"))
    embedded_df = load_saved_model(spark, folder, "stack").network.embed_as_features(
        trips
    )
    return embedded_df.select(TRIP_ID, *TRIP_FEATURES, *EMBEDDING_FEATURES)


def predict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the predict command on the input folder and read back the output of each usable saved model."""
    reports = predict(
        spark,
        materialize_data_folder(spark, folder, FEATURES),
        folder,
        create_scratch_folder(spark),
    )
    prediction_dfs = (
        read_predictions(spark, report.path).select(
            F.lit(report.model_name).alias("model_name"),
            F.lit(report.model_type).alias("model_type"),
            TRIP_ID,
            PREDICTION,
        )
        for report in reports
    )
    return reduce(DataFrame.union, prediction_dfs)


def prediction_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored forest scores after rescoring and upserting trips with late readings."""
    forest = load_saved_model(spark, folder, "forest")
    scores_table = IncrementalTripTable(
        spark,
        create_scratch_folder(spark),
        forest.predict,
        read_table(spark, folder, "readings"),
    )
    scores_table.merge(read_table(spark, folder, "late_readings"), "late")
    return scores_table.merge_report("late").select(
        TRIP_ID,
        PREDICTION,
        F.col("previous")[PREDICTION].alias("previous_prediction"),
        (F.col("merge_action") != "unchanged").alias("rescored"),
    )


def prediction_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export scores as plain CSV for downstream tools before and after merging late readings, and read both back."""
    forest = load_saved_model(spark, folder, "forest")
    root = create_scratch_folder(spark)
    scores_table = IncrementalTripTable(
        spark, f"{root}/stored", forest.predict, read_table(spark, folder, "readings")
    )
    scores_table.build()
    export_predictions(scores_table.table.read(), f"{root}/first")
    scores_table.merge(read_table(spark, folder, "late_readings"), "late")
    export_predictions(scores_table.table.read(), f"{root}/latest")

    def read_export(version: str) -> DataFrame:
        numbered_df = with_rank(
            read_exported_predictions(spark, f"{root}/{version}"), "line_no", ROW_NO
        )
        return numbered_df.select(
            F.lit(version).alias("edition"), TRIP_ID, PREDICTION, "line_no"
        )

    return read_export("first").union(read_export("latest"))


def trip_score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's effect on each trip's forest score, using the feature's median as the baseline."""
    model = load_saved_model(spark, folder, "forest")
    return explain_predictions(
        model.forest, model.inputs(read_table(spark, folder, "readings"))
    )
