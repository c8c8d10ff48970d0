"""The exploration queries in DuckDB SQL."""

from ridelens.analysis.projection import PROJECTED_FEATURES
from ridelens.operators.features import PROFILE_SIGNALS
from ridelens.plans.evaluation_sql import TRIP_PREDICTIONS, TRIP_TIMINGS
from ridelens.plans.labels_sql import DUPLICATE_LABELS, LABEL_BALANCE, RESOLVED_LABELS
from ridelens.plans.signals_sql import expand_template
from ridelens.plans.trips_sql import LABELLED_TRIP_FEATURES, TRIP_PROFILES

_LABELLED_TIMINGS = f"({TRIP_TIMINGS}) JOIN ({RESOLVED_LABELS}) USING (bookingid)"
_LOG_DURATIONS = f"""
SELECT label, log2(if(duration > 0, duration, NULL)) AS v FROM {_LABELLED_TIMINGS} WHERE duration < 7200
"""
_INTERVALS = f"SELECT label, duration / timed AS v FROM {_LABELLED_TIMINGS} WHERE duration / timed < 40"
_GYRO_VALUES = expand_template(
    "SELECT bookingid, 'gyro_@' AS axis, gyro_@ AS v FROM readings",
    separator=" UNION ALL ",
)


def _histogram_sql(values_sql: str, group_keys: str) -> str:
    return f"""
    WITH finite AS (SELECT * FROM ({values_sql}) WHERE isfinite(v)),
    shapes AS (
        SELECT {group_keys}, count(*) AS n, avg(v) AS bias, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
               min(v) - if(min(v) = max(v), 0.5, 0) AS low, max(v) + if(min(v) = max(v), 0.5, 0) AS high,
               (max(v) - min(v)) * pow(n, 1 / 3) / (2 * iqr) AS wanted,
               least(50, if(iqr = 0, floor(sqrt(n)), ceil(wanted - 1e-9)))::INT AS k
        FROM finite GROUP BY {group_keys}
    ), counted AS (
        SELECT {group_keys}, least(floor(k * (v - low) / (high - low)), k - 1)::INT AS bin_no, count(*) AS hits
        FROM finite JOIN shapes USING ({group_keys}) GROUP BY ALL
    )
    SELECT {group_keys}, bin_no,
           low + (high - low) * bin_no / k AS bin_low, low + (high - low) * (bin_no + 1) / k AS bin_high,
           coalesce(hits, 0) AS frequency, frequency / (n * (high - low) / k) AS density, bias
    FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM shapes) LEFT JOIN counted USING ({group_keys}, bin_no)"""


def _single_histogram_sql(values_sql: str) -> str:
    return f"SELECT * EXCLUDE (chart, bias) FROM ({_histogram_sql(f'SELECT 0 AS chart, v FROM ({values_sql})', 'chart')})"


def _density_sql(values_sql: str, group_key: str) -> str:
    return f"""
    WITH finite AS (SELECT * FROM ({values_sql}) WHERE isfinite(v)),
    shapes AS (
        SELECT {group_key}, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) - 3 * h AS low, max(v) + 3 * h AS high
        FROM finite GROUP BY {group_key} HAVING min(v) < max(v)
    ), grids AS (
        SELECT *, low + (high - low) * point_no / 99 AS x
        FROM (SELECT *, unnest(range(100))::INT AS point_no FROM shapes)
    )
    SELECT {group_key}, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grids JOIN finite USING ({group_key}) GROUP BY {group_key}, point_no, x"""


DURATION_HISTOGRAM = (
    f"SELECT * EXCLUDE (bias) FROM ({_histogram_sql(_LOG_DURATIONS, 'label')})"
)
LOGGING_INTERVAL_HISTOGRAM = (
    f"SELECT * EXCLUDE (bias) FROM ({_histogram_sql(_INTERVALS, 'label')})"
)
GYRO_HISTOGRAMS = _histogram_sql(_GYRO_VALUES, "bookingid, axis")
TRIP_LENGTH_HISTOGRAM = _single_histogram_sql(
    f"SELECT timed::DOUBLE AS v FROM ({TRIP_TIMINGS})"
)
SCORE_HISTOGRAM = _single_histogram_sql(
    f"SELECT prediction AS v FROM ({TRIP_PREDICTIONS})"
)

DURATION_DENSITY = _density_sql(_LOG_DURATIONS, "label")
LOGGING_INTERVAL_DENSITY = _density_sql(_INTERVALS, "label")
GYRO_DENSITY = _density_sql(_GYRO_VALUES, "axis")

LABEL_SHARE_BY_DURATION = f"""
SELECT (2 * ceil(duration / 120) - 2)::INT AS bin_minute,
       count(*) FILTER (label = 0) AS safe_trips, count(*) FILTER (label = 1) AS unsafe_trips,
       safe_trips / count(*) AS safe_share, unsafe_trips / count(*) AS unsafe_share
FROM {_LABELLED_TIMINGS} WHERE duration > 0 AND duration < 2400 GROUP BY bin_minute
"""

CORRELATION_MATRICES = f"""
WITH labelled AS (SELECT * FROM ({RESOLVED_LABELS}) SEMI JOIN readings USING (bookingid)),
stats AS (SELECT unnest(['mean', 'max', 'std']) AS stat),
names AS (SELECT unnest([{expand_template("'@'", ["bookingid", *PROFILE_SIGNALS, "label"])}]) AS name),
profiles AS (SELECT * FROM ({TRIP_PROFILES}) SEMI JOIN labelled USING (bookingid)),
variables AS (
    {expand_template("SELECT bookingid, '@' AS stat, feature, @_value AS v FROM profiles", ["mean", "max", "std"], " UNION ALL ")}
    UNION ALL {expand_template("SELECT bookingid, stat, '@', @ FROM labelled, stats", ["bookingid", "label"], " UNION ALL ")}
), measured AS (
    SELECT stat, a.feature AS feature_a, b.feature AS feature_b, count(*) AS complete,
           if(stddev_samp(a.v) >= 1e-9 AND stddev_samp(b.v) >= 1e-9, corr(a.v, b.v), NULL) AS correlation
    FROM variables a JOIN variables b USING (bookingid, stat) WHERE isfinite(a.v) AND isfinite(b.v) GROUP BY ALL
)
SELECT stat, feature_a, feature_b, coalesce(complete, 0) AS pairs, correlation
FROM (SELECT stat, a.name AS feature_a, b.name AS feature_b FROM stats, names a, names b)
LEFT JOIN measured USING (stat, feature_a, feature_b)
"""

LABEL_CORRELATIONS = f"""
SELECT stat, feature_a AS feature, pairs, correlation FROM ({CORRELATION_MATRICES})
WHERE feature_b = 'label' AND feature_a NOT IN ('bookingid', 'label')
"""

_Z_SCORE = "if(min(@) OVER () = max(@) OVER (), 0, (@ - avg(@) OVER ()) / stddev_pop(@) OVER ()) AS @"

STANDARDIZED_FEATURES = f"""
SELECT bookingid, label, {expand_template(_Z_SCORE, PROJECTED_FEATURES)}
FROM ({LABELLED_TRIP_FEATURES}) trips WHERE {expand_template("isfinite(trips.@::DOUBLE)", PROJECTED_FEATURES, " AND ")}
"""

_REPORT_TABLES = {
    "label_balance": LABEL_BALANCE,
    "duplicate_labels": DUPLICATE_LABELS,
    "correlation_matrices": CORRELATION_MATRICES,
    "label_correlations": LABEL_CORRELATIONS,
    "trip_projection": STANDARDIZED_FEATURES,
    "duration_histogram": DURATION_HISTOGRAM,
    "duration_density": DURATION_DENSITY,
    "label_share_by_duration": LABEL_SHARE_BY_DURATION,
    "logging_interval_histogram": LOGGING_INTERVAL_HISTOGRAM,
    "logging_interval_density": LOGGING_INTERVAL_DENSITY,
    "trip_length_histogram": TRIP_LENGTH_HISTOGRAM,
    "gyro_histograms": GYRO_HISTOGRAMS,
}

REPORT_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS report_table, count(*) AS row_count FROM ({query})"
    for name, query in _REPORT_TABLES.items()
)
