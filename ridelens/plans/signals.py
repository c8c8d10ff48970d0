"""Queries that return readings and the signals derived from them."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.models.reading_models import reading_inputs
from ridelens.operators import enrich, kinematics, readings, sequences
from ridelens.operators.labels import resolve_labels
from ridelens.schema import LABEL, ROW_NO, SENSORS, TRIP_ID
from ridelens.sources.tables import read_table


def reading_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Number the readings within each trip in time order."""
    return readings.number_readings(read_table(spark, folder, "readings")).select(
        ROW_NO, TRIP_ID, "second", "sequence"
    )


def gyro_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's rotation after subtracting the trip's gyroscope bias."""
    signals = enrich.enrich_gyro(read_table(spark, folder, "readings"), sequence=False)
    return signals.select(ROW_NO, TRIP_ID, *enrich.GYRO_COLUMNS)


def gyro_enrich_known_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate late readings with the gyroscope bias computed from the trip's earlier readings."""
    bias_df = enrich.compute_gyro_bias(read_table(spark, folder, "readings"))
    signals = enrich.enrich_gyro(
        read_table(spark, folder, "late_readings"), bias_df, sequence=False
    )
    return signals.select(ROW_NO, TRIP_ID, *enrich.GYRO_COLUMNS)


def accel_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Split each reading's acceleration into gravity and linear acceleration, and compute the phone's tilt."""
    signals = enrich.enrich_acceleration(
        read_table(spark, folder, "readings"), sequence=False
    )
    return signals.select(ROW_NO, TRIP_ID, *enrich.ACCEL_COLUMNS)


def diff_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time, bearing and speed deltas between consecutive readings."""
    signals = enrich.enrich_differences(
        read_table(spark, folder, "readings"), sequence=False
    )
    return signals.select(ROW_NO, TRIP_ID, *enrich.DIFF_COLUMNS)


def enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return every reading with all 28 derived columns."""
    return enrich.enrich(read_table(spark, folder, "readings")).select(
        ROW_NO, TRIP_ID, *SENSORS, *enrich.DERIVED_COLUMNS
    )


def labelled_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training set for the reading-level model: 21 input features and the trip label."""
    labels = resolve_labels(read_table(spark, folder, "trip_labels"))
    return reading_inputs(
        read_table(spark, folder, "readings"), labels, check=False
    ).dropna(subset=LABEL)


def scaled_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sequence network's 16 scaled input channels for each reading."""
    signals = enrich.add_reading_signals(read_table(spark, folder, "readings"))
    return sequences.scale_channels(signals).select(
        ROW_NO, TRIP_ID, *sequences.CHANNELS
    )


def trip_turn_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the actual turn angle and turn sharpness of each trip."""
    return kinematics.summarize_turns(read_table(spark, folder, "readings"))


def speed_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each trip's speed at two-second intervals."""
    return kinematics.resample_speed(read_table(spark, folder, "readings"))


def trip_lookup(
    spark: SparkSession, folder: str, booking_id: int | None = None
) -> DataFrame:
    """Return one trip's readings in time order, defaulting to the trip with the most readings."""
    readings_df = read_table(spark, folder, "readings")
    trip_id = (
        readings.find_largest_trip_id(readings_df) if booking_id is None else booking_id
    )
    return readings.get_trip_readings(readings_df, trip_id).select(
        ROW_NO, TRIP_ID, "place", *SENSORS
    )


def trip_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five readings of each trip."""
    return readings.get_first_readings(read_table(spark, folder, "readings")).select(
        TRIP_ID, "place", ROW_NO, *SENSORS
    )


def trip_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return all readings in long format for trip charts."""
    return readings.build_chart_series(read_table(spark, folder, "readings"))
