"""Streaming jobs that replay stored input in micro-batches until all of it is processed."""

import math

from pyspark.sql import DataFrame, SparkSession

from ridelens.plans.files import materialize_data_folder, summarize_trip_coverage
from ridelens.plans.scoring import load_saved_model
from ridelens.sources.delivery import FEATURES
from ridelens.sources.storage import create_scratch_folder
from ridelens.sources.tables import read_table
from ridelens.streaming import trips
from ridelens.streaming.ingest import ingest_files
from ridelens.streaming.runner import replay_as_stream

NUM_BATCHES = 3


def _replay_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return replay_as_stream(read_table(spark, folder, table), NUM_BATCHES)


def stream_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all feature files and summarize each trip's coverage in the readings table."""
    source = materialize_data_folder(spark, folder, FEATURES).feature_files()
    job = ingest_files(
        source,
        create_scratch_folder(spark),
        math.ceil(source.files.count() / NUM_BATCHES),
    )
    return summarize_trip_coverage(job.catch_up())


def stream_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings and return the final summary of each trip."""
    return trips.live_summaries(
        _replay_table(spark, folder, "readings"), create_scratch_folder(spark)
    ).catch_up()


def stream_label_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed labels and return the final label of each trip."""
    return trips.live_labels(
        _replay_table(spark, folder, "trip_labels"), create_scratch_folder(spark)
    ).catch_up()


def stream_driving_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings and return the alerts for speeding, jolts and sharp rotation."""
    return trips.build_alert_job(
        _replay_table(spark, folder, "readings"), create_scratch_folder(spark)
    ).catch_up()


def stream_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the reading scores and return the top five for each trip."""
    return trips.live_top_scores(
        _replay_table(spark, folder, "outside_reading_scores"),
        create_scratch_folder(spark),
    ).catch_up()


def stream_trip_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings and score each trip with the saved forest model."""
    model = load_saved_model(spark, folder, "forest")
    return trips.build_scoring_job(
        _replay_table(spark, folder, "readings"), model, create_scratch_folder(spark)
    ).catch_up()
