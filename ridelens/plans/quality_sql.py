"""The exact (non-approximate) data quality queries in DuckDB SQL."""

from ridelens.operators.features import TRIP_FEATURES
from ridelens.plans import trips_sql
from ridelens.plans.labels_sql import RESOLVED_LABELS, TRIP_SIZES
from ridelens.plans.signals_sql import expand_template
from ridelens.schema import SENSORS

DATASET_COUNTS = f"""
SELECT (SELECT count(*) FROM readings) AS reading_rows, (SELECT count(*) FROM trip_labels) AS label_rows,
       count(*) AS trips, count(label) AS labelled_trips, count(*) FILTER (label = 1) AS unsafe_trips,
       coalesce(max(sizes.reading_rows), 0) AS largest_trip_rows
FROM ({TRIP_SIZES}) sizes LEFT JOIN ({RESOLVED_LABELS}) USING (bookingid)
"""

SENSOR_REPORT = expand_template(
    """
    SELECT '@' AS sensor, count(*) - count(@) AS null_rows, count(*) FILTER (isnan(@)) AS nan_rows,
           count(*) FILTER (NOT isnan(@)) AS value_rows,
           min(@) FILTER (NOT isnan(@)) AS min_value, max(@) FILTER (NOT isnan(@)) AS max_value,
           count(DISTINCT bookingid) - count(DISTINCT bookingid) FILTER (NOT isnan(@)) AS blank_trips
    FROM readings
    """,
    SENSORS,
    "UNION ALL",
)

UNUSABLE_TRIPS = f"""
SELECT bookingid, reading_rows,
       coalesce(list(feature ORDER BY feature) FILTER (value IS NULL), []) AS null_features,
       coalesce(list(feature ORDER BY feature) FILTER (isinf(value)), []) AS infinite_features
FROM (FROM ({trips_sql.TRIP_FEATURES}) UNPIVOT INCLUDE NULLS (value FOR feature IN ({expand_template("@", TRIP_FEATURES)})))
JOIN ({TRIP_SIZES}) USING (bookingid)
WHERE value IS NULL OR isinf(value) GROUP BY bookingid, reading_rows
"""

SEQUENCE_COVERAGE = f"""
SELECT max_len, count(bookingid) AS trips, count(*) FILTER (reading_rows > max_len) AS cut_trips,
       coalesce(sum(if(reading_rows > max_len, max_len, reading_rows)), 0)::BIGINT AS kept_readings,
       sum(greatest(reading_rows - max_len, 0))::BIGINT AS cut_readings,
       sum(greatest(max_len - reading_rows, 0))::BIGINT AS padding_steps
FROM (VALUES (50), (100), (200), (400), (800)) lengths(max_len) LEFT JOIN ({TRIP_SIZES}) ON true
GROUP BY max_len
"""
