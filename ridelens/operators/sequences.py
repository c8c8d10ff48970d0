"""Build fixed-length sequences of scaled signals as input to the sequence network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.operators.enrich import add_numbered_signals
from ridelens.schema import TRIP_ID

SEQUENCE_LENGTH = 200

# Sequence channels in order, each with the divisor that scales it to roughly [-1, 1].
CHANNEL_DIVISORS = {
    "acceleration_x": 10,
    "acceleration_y": 10,
    "acceleration_z": 10,
    "acceleration_gravity_diff_magnitude": 1,
    "bearing": 360,
    "gyro_x_filtered": 1,
    "gyro_y_filtered": 1,
    "gyro_z_filtered": 1,
    "gyro_filtered_magnitude": 1,
    "speed": 35,
    "accuracy": 15,
    "second": 1750,
    "second_diff": 30,
    "orientation_theta": 180,
    "orientation_psi": 180,
    "orientation_phi": 180,
}
CHANNELS = tuple(CHANNEL_DIVISORS)


def _scaled_channel_exprs() -> dict[str, Column]:
    return {name: F.col(name) / divisor for name, divisor in CHANNEL_DIVISORS.items()}


def scale_channels(enriched: DataFrame) -> DataFrame:
    """Scale the 16 channels of enriched readings by their fixed divisors, without clipping."""
    return enriched.withColumns(_scaled_channel_exprs())


def collect_last_steps(length: int = SEQUENCE_LENGTH) -> Column:
    """Return an aggregate over `add_numbered_signals` output that collects a trip's last `length` scaled readings in order.

    Earlier readings never enter the aggregation buffer, so it stays small regardless of trip size. The result
    is not padded, which keeps short trips cheap to store and to transfer to Python.
    """
    values = F.array(
        *(
            F.coalesce(channel, F.lit(0.0))
            for channel in _scaled_channel_exprs().values()
        )
    )
    step = F.when(
        F.col("place") > F.col("trip_rows") - length,
        F.struct("place", values.alias("values")),
    )
    return F.sort_array(F.collect_list(step))["values"]


def build_trip_sequences(
    readings: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build a `length` x 16 `matrix` per trip, left-padded with zeros. `kept_readings` is the unpadded length."""
    trips = (
        add_numbered_signals(readings, tail=length)
        .groupBy(TRIP_ID)
        .agg(collect_last_steps(length).alias("steps"))
    )
    step_count = F.size("steps")
    padding = F.array_repeat(
        F.array_repeat(F.lit(0.0), len(CHANNELS)), length - step_count
    )
    return trips.select(
        TRIP_ID,
        step_count.alias("kept_readings"),
        F.concat(padding, "steps").alias("matrix"),
    )
