"""DuckDB SQL versions of the signal queries, using plain window functions partitioned by trip."""

from collections.abc import Iterable

from ridelens.models.reading_models import READING_FEATURES
from ridelens.operators.enrich import (
    ACCEL_COLUMNS,
    DERIVED_COLUMNS,
    DIFF_COLUMNS,
    GYRO_COLUMNS,
)
from ridelens.plans.labels_sql import RESOLVED_LABELS
from ridelens.schema import SENSORS


def expand_template(
    template: str, names: Iterable = "xyz", separator: str = ", "
) -> str:
    """Render the template once per name, substituting the name for every `@`, and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def nan_to_null_sql(expr: str) -> str:
    """Return SQL that converts NaN to null."""
    return f"if(isnan({expr}), NULL, {expr})"


def length(template: str) -> str:
    """Return SQL for the Euclidean norm of a three-axis signal."""
    return f"sqrt({expand_template(f'pow({template}, 2)', separator=' + ')})"


def stddev_sql(expr: str, over_clause: str = "") -> str:
    """Return SQL for the sample standard deviation, which is null if any value is infinite."""
    finite_stddev = f"stddev_samp(if(isfinite({expr}), {expr}, NULL)) {over_clause}"
    return (
        f"CASE WHEN NOT bool_or(isinf({expr})) {over_clause} THEN {finite_stddev} END"
    )


def cleaned_readings_sql(table: str = "readings") -> str:
    """Return a query that selects readings with NaN sensor values converted to null."""
    return f"SELECT row_no, bookingid, {expand_template(nan_to_null_sql('@') + ' AS @', SENSORS)} FROM {table}"


def _divide_sql(numerator: str, denominator: str) -> str:
    return nan_to_null_sql(
        f"CASE WHEN {denominator} <> 0 THEN {numerator} / {denominator} WHEN {denominator} = 0 THEN {numerator} * 'Infinity'::DOUBLE END"
    )


def _tilt_sql(numerator: str, denominator: str) -> str:
    return f"atan({_divide_sql(numerator, denominator)}) * 360 / pi()"


def enriched_readings_sql(table: str = "readings", reach: int = 2) -> str:
    """Return a query that adds all derived columns. Gravity is a moving average over `reach` rows on each side."""
    x, y, z = (f"acceleration_{axis}_gravity" for axis in "xyz")
    return f"""
    WITH windowed AS (
        SELECT *,
               CASE WHEN second IS NOT NULL THEN row_number() OVER timed END AS sequence,
               {expand_template(nan_to_null_sql("avg(gyro_@) OVER trip") + " AS gyro_@_stable")},
               {expand_template(nan_to_null_sql("avg(acceleration_@) OVER around") + " AS acceleration_@_gravity")},
               {expand_template(nan_to_null_sql("@ - lag(@) OVER timed") + " AS @_change", ["second", "bearing", "speed"])},
               {nan_to_null_sql("sum(accuracy) OVER (timed ROWS 1 PRECEDING)")} AS accuracy_sum
        FROM ({cleaned_readings_sql(table)})
        WINDOW trip AS (PARTITION BY bookingid),
               timed AS (PARTITION BY bookingid ORDER BY second NULLS LAST, row_no),
               around AS (timed ROWS BETWEEN {reach} PRECEDING AND {reach} FOLLOWING)
    ), residuals AS (
        SELECT *,
               {expand_template(nan_to_null_sql("gyro_@ - gyro_@_stable") + " AS gyro_@_filtered")},
               {expand_template(nan_to_null_sql("acceleration_@ - acceleration_@_gravity") + " AS acceleration_@_gravity_diff")},
               bearing_change + CASE WHEN bearing_change < -180 THEN 180 WHEN bearing_change > 180 THEN -180 ELSE 0 END
                   AS turn
        FROM windowed
    ), lengths AS (
        SELECT *,
               {length("gyro_@_filtered")} AS gyro_filtered_magnitude,
               {length("acceleration_@")} AS acceleration_magnitude,
               {length("acceleration_@_gravity_diff")} AS acceleration_gravity_diff_magnitude
        FROM residuals
    )
    SELECT row_no, bookingid, {expand_template("@", (*SENSORS, *DERIVED_COLUMNS))} FROM (
        SELECT *,
               {stddev_sql("gyro_filtered_magnitude", "OVER trip")} AS gyro_filtered_std,
               {stddev_sql("acceleration_magnitude", "OVER trip")} AS acceleration_std,
               {stddev_sql("acceleration_gravity_diff_magnitude", "OVER trip")} AS acceleration_gravity_diff_std,
               {_tilt_sql(x, f"sqrt({y} * {y} + {z} * {z})")} AS orientation_theta,
               {_tilt_sql(y, f"sqrt({x} * {x} + {z} * {z})")} AS orientation_psi,
               {_tilt_sql(f"sqrt({x} * {x} + {y} * {y})", z)} AS orientation_phi,
               coalesce(second_change, 0) AS second_diff,
               coalesce(turn, 0) AS bearing_diff,
               coalesce(speed_change, 0) AS speed_diff,
               coalesce({_divide_sql("turn", "second_change")}, 0) AS bearing_dps,
               coalesce({_divide_sql("speed_change", "second_change")}, 0) AS speed_dps
        FROM lengths WINDOW trip AS (PARTITION BY bookingid)
    )"""


ENRICHED_READINGS = enriched_readings_sql()

READING_SEQUENCE = (
    f"SELECT row_no, bookingid, second, sequence FROM ({ENRICHED_READINGS})"
)
GYRO_SIGNALS = f"SELECT row_no, bookingid, {expand_template('@', GYRO_COLUMNS)} FROM ({ENRICHED_READINGS})"
ACCELERATION_SIGNALS = f"SELECT row_no, bookingid, {expand_template('@', ACCEL_COLUMNS)} FROM ({enriched_readings_sql(reach=1)})"
DIFFERENCE_SIGNALS = f"SELECT row_no, bookingid, {expand_template('@', DIFF_COLUMNS)} FROM ({ENRICHED_READINGS})"


def _gyro_bias_sql(table: str) -> str:
    return f"SELECT bookingid, {expand_template(nan_to_null_sql('avg(gyro_@)') + ' AS @')} FROM ({cleaned_readings_sql(table)}) GROUP BY bookingid"


GYRO_SIGNALS_WITH_KNOWN_BIAS = f"""
WITH calibrated AS (
    SELECT row_no, bookingid,
           {expand_template("coalesce(earlier.@, own.@) AS gyro_@_stable")},
           {expand_template(nan_to_null_sql("gyro_@ - gyro_@_stable") + " AS gyro_@_filtered")},
           {length("gyro_@_filtered")} AS gyro_filtered_magnitude
    FROM ({cleaned_readings_sql("late_readings")})
    JOIN ({_gyro_bias_sql("late_readings")}) own USING (bookingid) LEFT JOIN ({_gyro_bias_sql("readings")}) earlier USING (bookingid)
)
SELECT *, {stddev_sql("gyro_filtered_magnitude", "OVER (PARTITION BY bookingid)")} AS gyro_filtered_std FROM calibrated
"""

LABELLED_READINGS = f"""
SELECT row_no, bookingid, label, {expand_template("@", READING_FEATURES)}
FROM ({ENRICHED_READINGS}) JOIN ({RESOLVED_LABELS}) USING (bookingid)
"""

CHANNEL_SCALING = f"""
{expand_template("acceleration_@ / 10 AS acceleration_@")}, acceleration_gravity_diff_magnitude, bearing / 360 AS bearing,
{expand_template("gyro_@_filtered")}, gyro_filtered_magnitude, speed / 35 AS speed, accuracy / 15 AS accuracy,
second / 1750 AS second, second_diff / 30 AS second_diff,
{expand_template("orientation_@ / 180 AS orientation_@", ["theta", "psi", "phi"])}
"""

SCALED_CHANNELS = (
    f"SELECT row_no, bookingid, {CHANNEL_SCALING} FROM ({ENRICHED_READINGS})"
)

TURN_SUMMARY = f"""
WITH changes AS (
    SELECT bookingid, {nan_to_null_sql("abs(bearing - lag(bearing) OVER timed)")} AS apart,
           {nan_to_null_sql("second - lag(second) OVER timed")} AS seconds
    FROM ({cleaned_readings_sql()}) WINDOW timed AS (PARTITION BY bookingid ORDER BY second NULLS LAST, row_no)
), steps AS (
    SELECT bookingid, seconds, if(seconds <> 0, apart, NULL) AS step, {nan_to_null_sql("180 - abs(step % 360 - 180)")} AS turn
    FROM changes
)
SELECT bookingid, count(step) AS step_count, count(*) FILTER (step > 180) AS north_crossings,
       coalesce(sum(turn), 0) AS total_turn, max(turn / seconds) AS turn_dps_max
FROM steps GROUP BY bookingid
"""

RESAMPLED_SPEED = """
WITH points AS (
    SELECT bookingid, second, avg(speed) AS speed FROM readings
    WHERE isfinite(second) AND isfinite(speed) GROUP BY bookingid, second
), segments AS (
    SELECT *, lead(second) OVER timed AS next_second, lead(speed) OVER timed AS next_speed
    FROM points WINDOW timed AS (PARTITION BY bookingid ORDER BY second)
), ticks AS (
    SELECT *, 2 * floor(second / 2)::BIGINT + unnest(range(0, 34, 2)) AS grid_second
    FROM segments WHERE next_second - second <= 30
)
SELECT bookingid, second::BIGINT AS grid_second, speed FROM points WHERE second % 2 = 0
UNION ALL
SELECT bookingid, grid_second, speed + (next_speed - speed) * (grid_second - second) / (next_second - second)
FROM ticks WHERE grid_second > second AND grid_second < next_second
"""

_NUMBERED_READINGS = f"""
SELECT *, row_number() OVER (PARTITION BY bookingid ORDER BY second NULLS LAST, row_no) AS place FROM ({cleaned_readings_sql()})
"""

LARGEST_TRIP = f"""
SELECT row_no, bookingid, place, {expand_template("@", SENSORS)} FROM ({_NUMBERED_READINGS})
WHERE bookingid = (SELECT bookingid FROM readings GROUP BY bookingid ORDER BY count(*) DESC, bookingid LIMIT 1)
"""

TRIP_PREVIEWS = f"SELECT bookingid, place::INT AS place, row_no, {expand_template('@', SENSORS)} FROM ({_NUMBERED_READINGS}) WHERE place <= 5"


def _chart_panel_sql(title: str, signals: Iterable[str]) -> str:
    series_template = f"SELECT row_no, bookingid, second, '{title}' AS panel, '@' AS series, @ AS value FROM signals"
    return expand_template(series_template, signals, " UNION ALL ")


TRIP_SERIES = f"""
WITH signals AS (SELECT *, {length("acceleration_@")} AS acceleration_magnitude FROM ({cleaned_readings_sql()}))
{_chart_panel_sql("acceleration", ["acceleration_x", "acceleration_y", "acceleration_z", "acceleration_magnitude"])}
UNION ALL {_chart_panel_sql("gyro", ["gyro_x", "gyro_y", "gyro_z"])}
UNION ALL {_chart_panel_sql("speed", ["speed", "accuracy"])}
"""
