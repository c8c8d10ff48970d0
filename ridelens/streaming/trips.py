"""Streaming trip views over readings, labels and scores that may arrive out of order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.durations import trip_minute
from ridelens.functions.motion import magnitude
from ridelens.functions.numeric import is_finite, mean, spread
from ridelens.jobs.incremental import IncrementalTripTable
from ridelens.models.trip_models import TripModel
from ridelens.operators.enrich import GYRO_BIAS
from ridelens.operators.labels import summarize_labels
from ridelens.operators.readings import clean_readings
from ridelens.operators.top_scores import (
    TOP_K,
    known_scores,
    top_columns,
    top_scores_wide,
)
from ridelens.schema import ACCELERATION, GYRO, PREDICTION, ROW_SCORE, TRIP_ID
from ridelens.sources.versions import KeyedTable
from ridelens.streaming.runner import StreamJob, build_upsert_job


@dataclass(frozen=True)
class AlertThresholds:
    """Values a reading must exceed to raise an alert: speed (m/s), jolt (m/s^2 including gravity), rotation (rad/s)."""

    speed: float = 25.0
    jolt: float = 15.0
    rotation: float = 1.0


def summarize_trips(readings: DataFrame) -> DataFrame:
    """Aggregate each trip's duration, maximum speed, acceleration statistics and gyroscope bias.

    The streaming state is about a dozen numbers per trip.
    """
    acceleration_magnitude = magnitude(*ACCELERATION)
    return (
        clean_readings(readings)
        .groupBy(TRIP_ID)
        .agg(
            F.count("*").alias("reading_rows"),
            F.max("second").alias("second_max"),
            F.max("speed").alias("speed_max"),
            F.max(acceleration_magnitude).alias("acceleration_magnitude_max"),
            spread(acceleration_magnitude).alias("acceleration_std"),
            *(mean(axis).alias(bias) for axis, bias in zip(GYRO, GYRO_BIAS)),
        )
    )


def detect_driving_alerts(
    readings: DataFrame, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return one alert per trip, trip minute and alert kind, with its `hits`, `first_second` and `peak`."""
    alert_rules = {
        "speeding": (F.col("speed"), thresholds.speed),
        "jolt": (magnitude(*ACCELERATION), thresholds.jolt),
        "rotation": (magnitude(*GYRO), thresholds.rotation),
    }
    checks = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.when(metric > threshold, metric).alias("excess"),
        )
        for kind, (metric, threshold) in alert_rules.items()
    ]
    checks_df = (
        clean_readings(readings)
        .filter(is_finite("second"))
        .select(TRIP_ID, "second", F.inline(F.array(*checks)))
    )
    return (
        checks_df.dropna(subset="excess")
        .groupBy(TRIP_ID, trip_minute("second").alias("trip_minute"), "kind")
        .agg(
            F.count("*").alias("hits"),
            F.min("second").alias("first_second"),
            F.max("excess").alias("peak"),
        )
    )


def live_summaries(readings: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains the output of `summarize_trips` for a stream of readings."""
    return build_upsert_job(summarize_trips(readings), [TRIP_ID], path)


def build_alert_job(
    readings: DataFrame, path: str, thresholds: AlertThresholds = AlertThresholds()
) -> StreamJob:
    """Build a job that inserts each driving alert in the batch that first triggers it and updates it afterwards."""
    return build_upsert_job(
        detect_driving_alerts(readings, thresholds),
        [TRIP_ID, "trip_minute", "kind"],
        path,
    )


def live_labels(labels: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains one label per trip. A later safe label never overwrites an unsafe one."""
    return build_upsert_job(summarize_labels(labels), [TRIP_ID], path)


def live_top_scores(scores: DataFrame, path: str, k: int = TOP_K) -> StreamJob:
    """Build a job that maintains the top `k` reading scores for each trip.

    The output table serves as the state: each batch is ranked together with the stored scores for its trips.
    """
    table = KeyedTable(scores.sparkSession, f"{path}/table", [TRIP_ID])

    @table.listed_once()
    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        counts_df = batch_df.groupBy(TRIP_ID).agg(F.count("*").alias("scored_readings"))
        if table.live():
            existing_df = table.read(keys=counts_df)
            unpadded_scores = F.slice(
                F.array(*top_columns(k)),
                1,
                F.least("scored_readings", F.lit(k)).cast("int"),
            )
            batch_df = batch_df.union(
                existing_df.select(TRIP_ID, F.explode(unpadded_scores))
            )
            counts_df = counts_df.union(existing_df.select(*counts_df.columns))
        totals_df = counts_df.groupBy(TRIP_ID).agg(
            F.sum("scored_readings").alias("scored_readings")
        )
        table.upsert(totals_df.join(top_scores_wide(batch_df, k), TRIP_ID), tag)

    return StreamJob(
        known_scores(scores).select(TRIP_ID, ROW_SCORE), path, upsert_batch, table.read
    )


def build_scoring_job(readings: DataFrame, model: TripModel, path: str) -> StreamJob:
    """Build a job that rescores every trip in each batch using all of its readings received so far."""
    model.require_fitted()

    def score_trips(readings_df: DataFrame) -> DataFrame:
        return model.score_trips(model.inputs(readings_df)).select(
            TRIP_ID, "reading_rows", PREDICTION
        )

    trip_scores = IncrementalTripTable(
        readings.sparkSession, path, score_trips, numbered_afresh=False
    )
    return StreamJob(readings, path, trip_scores.merge, trip_scores.table.read)
