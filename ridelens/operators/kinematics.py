"""Vehicle kinematics: turn statistics and speed resampled to a fixed time interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.motion import residual, turn_angle
from ridelens.functions.numeric import is_finite, total
from ridelens.operators.readings import slice_trips
from ridelens.operators.slicing import Slices
from ridelens.schema import TRIP_ID


def summarize_turns(readings: DataFrame) -> DataFrame:
    """Compute each trip's total turn angle and maximum turn rate.

    Bearings wrap around at 360 degrees, so 10 and 340 are 30 degrees apart. A step is a pair of
    consecutive readings with non-null bearings and distinct, non-null timestamps.
    """
    rows, slices = slice_trips(readings, overlap=1)
    diff_exprs = {
        f"{name}_diff": residual(name, F.lag(name).over(slices.window))
        for name in ("bearing", "second")
    }
    is_step = F.col("bearing_diff").isNotNull() & (F.col("second_diff") > 0)
    turn = F.when(is_step, turn_angle("bearing_diff"))
    steps = slices.finish(rows.withColumns(diff_exprs))
    return steps.groupBy(TRIP_ID).agg(
        F.count_if(is_step).alias("step_count"),
        F.count_if(is_step & (F.abs("bearing_diff") > 180)).alias("north_crossings"),
        total(turn).alias("total_turn"),
        F.max(F.try_divide(turn, "second_diff")).alias("turn_dps_max"),
    )


def resample_speed(
    readings: DataFrame, interval: int = 2, max_gap: float = 30
) -> DataFrame:
    """Resample each trip's speed at every multiple of `interval` seconds using linear interpolation.

    Readings with the same timestamp are averaged into one point. Gaps longer than `max_gap`
    seconds are not interpolated, which also bounds the number of output rows per point.
    """
    valid_readings = readings.filter(is_finite("second") & is_finite("speed"))
    slices = Slices.plan(valid_readings, [TRIP_ID], ["second"], overlap=1)
    points = slices.spread(
        valid_readings.groupBy(TRIP_ID, "second").agg(F.avg("speed").alias("speed"))
    )
    lead_exprs = {
        f"next_{name}": F.lead(name).over(slices.window) for name in ("second", "speed")
    }
    segments = slices.finish(points.withColumns(lead_exprs))

    start = F.col("second")
    end = F.col("next_second")
    speed = F.col("speed")
    first_tick = F.ceil(start / interval)
    last_tick = F.when(end - start <= max_gap, F.ceil(end / interval) - 1).otherwise(
        F.floor(start / interval)
    )
    ticks = segments.withColumn(
        "tick",
        F.explode(F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))),
    )
    grid_second = F.try_multiply("tick", F.lit(interval))
    interpolated = speed + (F.col("next_speed") - speed) * (grid_second - start) / (
        end - start
    )
    grid_speed = F.when(grid_second == start, speed).otherwise(interpolated)
    return ticks.select(
        TRIP_ID, grid_second.alias("grid_second"), grid_speed.alias("speed")
    ).dropna(subset="grid_second")
