"""DuckDB SQL batch queries that define the expected results of the streaming jobs."""

from ridelens.plans.files_sql import FOLDER_READINGS
from ridelens.plans.labels_sql import TRIP_SIZES
from ridelens.plans.scoring_sql import FOREST_SCORES
from ridelens.plans.signals_sql import (
    cleaned_readings_sql,
    stddev_sql,
    expand_template,
    nan_to_null_sql,
    length,
)

INGESTED_TRIPS = f"""
SELECT bookingid, count(*) AS reading_rows, count(DISTINCT file_path) AS files,
       min(second) AS second_min, max(second) AS second_max
FROM ({FOLDER_READINGS}) GROUP BY bookingid
"""

TRIP_SUMMARY = f"""
SELECT bookingid, count(*) AS reading_rows, max(second) AS second_max, max(speed) AS speed_max,
       max(force) AS acceleration_magnitude_max, {stddev_sql("force")} AS acceleration_std,
       {expand_template(nan_to_null_sql("avg(gyro_@)") + " AS gyro_@_stable")}
FROM (SELECT *, {length("acceleration_@")} AS force FROM ({cleaned_readings_sql()})) GROUP BY bookingid
"""

LABEL_SUMMARY = """
SELECT bookingid, max(label) AS label, count(*) AS label_rows, count(DISTINCT label) = 2 AS conflicting
FROM trip_labels WHERE bookingid IS NOT NULL AND label IN (0, 1) GROUP BY bookingid
"""

DRIVING_ALERTS = f"""
WITH timed AS (SELECT * FROM ({cleaned_readings_sql()}) WHERE isfinite(second)),
triggers AS (
    SELECT bookingid, second, 'speeding' AS kind, speed AS measure FROM timed WHERE measure > 25
    UNION ALL SELECT bookingid, second, 'jolt', {length("acceleration_@")} AS measure FROM timed WHERE measure > 15
    UNION ALL SELECT bookingid, second, 'rotation', {length("gyro_@")} AS measure FROM timed WHERE measure > 1
)
SELECT bookingid, floor(second / 60)::BIGINT AS trip_minute, kind,
       count(*) AS hits, min(second) AS first_second, max(measure) AS peak
FROM triggers GROUP BY ALL
"""

COUNTED_FOREST_SCORES = (
    f"SELECT * FROM ({TRIP_SIZES}) JOIN ({FOREST_SCORES}) USING (bookingid)"
)
