"""Queries that aggregate readings into per-trip features, profiles and sequences."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.jobs.incremental import IncrementalTripTable
from ridelens.operators import features, sequences
from ridelens.operators.joins import label_trips
from ridelens.sources.storage import create_scratch_folder
from ridelens.sources.tables import read_table


def trip_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 18 per-trip features used to train the forest models."""
    return features.trip_features(read_table(spark, folder, "readings"))


def labelled_trip_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the forest model's training set by joining trip features with their safety labels."""
    return label_trips(
        trip_features(spark, folder), read_table(spark, folder, "trip_labels")
    )


def trip_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, maximum and standard deviation of 18 signals for each trip."""
    return features.unpivot_profiles(
        features.compute_trip_profiles(read_table(spark, folder, "readings"))
    )


def trip_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sequence network's input: one matrix of 200 time steps by 16 channels per trip."""
    return sequences.build_trip_sequences(read_table(spark, folder, "readings"))


def trip_features_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert late-arriving readings and return the feature table with each trip's merge action."""
    table = IncrementalTripTable(
        spark,
        create_scratch_folder(spark),
        features.trip_features,
        read_table(spark, folder, "readings"),
    )
    table.merge(read_table(spark, folder, "late_readings"), "late")
    return table.merge_report("late").drop("previous")


def trip_features_second_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert two late batches in order and return the feature table with the second batch's merge actions."""
    path = create_scratch_folder(spark)
    initial_df = read_table(spark, folder, "readings")
    for batch_name in ("late_readings", "second_late_readings"):
        table = IncrementalTripTable(spark, path, features.trip_features, initial_df)
        table.merge(read_table(spark, folder, batch_name), batch_name)
    return table.merge_report(batch_name).drop("previous")
