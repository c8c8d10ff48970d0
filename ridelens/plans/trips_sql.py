"""DuckDB SQL versions of the trip queries."""

from ridelens.operators.features import MAX_SIGNALS, PROFILE_SIGNALS, STD_SIGNALS
from ridelens.plans.labels_sql import RESOLVED_LABELS
from ridelens.plans.signals_sql import (
    CHANNEL_SCALING,
    ENRICHED_READINGS,
    stddev_sql,
    expand_template,
    enriched_readings_sql,
    nan_to_null_sql,
)


def features(table: str = "readings") -> str:
    """Return a query that computes the 18 per-trip features from a readings table."""
    return f"""
    SELECT bookingid, {expand_template("max(@) AS @_max", MAX_SIGNALS)}, {expand_template(stddev_sql("@") + " AS @_std", STD_SIGNALS)},
           max(second) / max(sequence) AS second_sequence_ratio
    FROM ({enriched_readings_sql(table)}) GROUP BY bookingid"""


def steps(table: str = "readings") -> str:
    """Return a query for each trip's `channels` at time steps `t` 0 to 199. `real` is false for padding rows."""
    return f"""
    WITH scaled AS (
        SELECT bookingid, t, {CHANNEL_SCALING} FROM (
            SELECT *,
                   200 - row_number() OVER (PARTITION BY bookingid ORDER BY second DESC NULLS FIRST, row_no DESC) AS t
            FROM ({enriched_readings_sql(table)})
        ) WHERE t >= 0
    ), listed AS (
        SELECT bookingid, t, list_value(*COLUMNS(* EXCLUDE (bookingid, t))) AS given FROM scaled
    )
    SELECT bookingid, t, given IS NOT NULL AS real, [coalesce(given[no], 0) FOR no IN range(1, 17)] AS channels
    FROM (SELECT bookingid, unnest(range(200)) AS t FROM (SELECT DISTINCT bookingid FROM {table}))
    LEFT JOIN listed USING (bookingid, t)"""


def _merged_features_sql(*tables: str) -> str:
    """Return a query for trip features over the union of `tables`, with each trip's merge action for the last one."""
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT *, {index} AS delivery FROM {table}"
        for index, table in enumerate(tables)
    )
    return f"""
    WITH together AS (
        SELECT * EXCLUDE (delivery) REPLACE (row_number() OVER (ORDER BY delivery, row_no) AS row_no)
        FROM ({union_sql})
    )
    SELECT *, CASE WHEN bookingid NOT IN ({expand_template("SELECT bookingid FROM @", tables[:-1], " UNION ")}) THEN 'inserted'
                   WHEN bookingid IN (SELECT bookingid FROM {tables[-1]}) THEN 'updated'
                   ELSE 'unchanged' END AS merge_action
    FROM ({features("together")})"""


TRIP_FEATURES = features()

LABELLED_TRIP_FEATURES = (
    f"SELECT * FROM ({TRIP_FEATURES}) JOIN ({RESOLVED_LABELS}) USING (bookingid)"
)

TRIP_PROFILES = f"""
SELECT bookingid, feature,
       {nan_to_null_sql("avg(value)")} AS mean_value, max(value) AS max_value, {stddev_sql("value")} AS std_value
FROM ({ENRICHED_READINGS}) UNPIVOT INCLUDE NULLS (value FOR feature IN ({expand_template("@", PROFILE_SIGNALS)}))
GROUP BY bookingid, feature
"""

TRIP_SEQUENCES = f"""
SELECT bookingid, (count(*) FILTER (real))::INT AS kept_readings, list(channels ORDER BY t) AS matrix
FROM ({steps()}) GROUP BY bookingid
"""

MERGED_TRIP_FEATURES = _merged_features_sql("readings", "late_readings")
TWICE_MERGED_TRIP_FEATURES = _merged_features_sql(
    "readings", "late_readings", "second_late_readings"
)
