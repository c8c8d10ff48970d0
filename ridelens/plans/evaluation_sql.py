"""DuckDB reference SQL for the evaluation queries. AUC is computed from rank sums, as in the Mann-Whitney U test."""

from ridelens.plans.labels_sql import RESOLVED_LABELS
from ridelens.plans.signals_sql import (
    cleaned_readings_sql,
    expand_template,
    nan_to_null_sql,
)

TRIP_PREDICTIONS = """
SELECT bookingid, max(prediction) FILTER (NOT isnan(prediction)) AS prediction FROM outside_scores GROUP BY bookingid
"""

TRIP_TIMINGS = """
SELECT bookingid, max(second) AS duration, count(*) AS timed FROM readings WHERE NOT isnan(second) GROUP BY bookingid
"""

PREDICTIONS_WITH_LABELS = f"SELECT * FROM ({TRIP_PREDICTIONS}) LEFT JOIN ({RESOLVED_LABELS}) USING (bookingid)"


def _auc_sql(source_sql: str, score_col: str, group_col: str | None = None) -> str:
    partition_key = group_col or "true"
    return f"""
    SELECT {f"{group_col}," if group_col else ""}
           count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {partition_key} ORDER BY {score_col})
                  + (count(*) OVER (PARTITION BY {partition_key}, {score_col}) - 1) / 2 AS mean_rank
        FROM ({source_sql}) WHERE NOT isnan({score_col}) AND label IS NOT NULL
    ) {f"GROUP BY {group_col}" if group_col else ""}"""


EVALUATION = f"""
SELECT prediction_rows, label_rows, trips, trips - positives - negatives AS incomplete, positives, negatives, auc
FROM (
    SELECT *, (SELECT count(*) FROM outside_scores) AS prediction_rows,
           (SELECT count(*) FROM trip_labels) AS label_rows,
           (SELECT count(DISTINCT bookingid) FROM outside_scores) AS trips
    FROM ({_auc_sql(PREDICTIONS_WITH_LABELS, "prediction")})
)
"""

ROC_CURVE = f"""
WITH judged AS (SELECT * FROM ({PREDICTIONS_WITH_LABELS}) WHERE prediction IS NOT NULL AND label IS NOT NULL),
points AS (
    SELECT DISTINCT prediction AS threshold,
           count(*) FILTER (label = 1) OVER falling AS true_positives,
           count(*) FILTER (label = 0) OVER falling AS false_positives,
           true_positives / nullif(count(*) FILTER (label = 1) OVER (), 0) AS tpr,
           false_positives / nullif(count(*) FILTER (label = 0) OVER (), 0) AS fpr
    FROM judged WINDOW falling AS (ORDER BY prediction DESC)
), strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER falling) * (tpr + lag(tpr, 1, 0) OVER falling) / 2 AS strip
    FROM points WINDOW falling AS (ORDER BY threshold DESC)
)
SELECT * EXCLUDE (strip), sum(strip) OVER (ORDER BY threshold DESC) AS area FROM strips
"""

AUC_BY_DURATION = _auc_sql(
    f"""
    SELECT *, if(duration >= 2400, 40, 2 * ceil(duration / 120) - 2)::INT AS bin_minute
    FROM ({PREDICTIONS_WITH_LABELS}) JOIN ({TRIP_TIMINGS}) USING (bookingid) WHERE duration > 0
    """,
    "prediction",
    "bin_minute",
)

READING_LEVEL_AUC = _auc_sql(
    f"SELECT * FROM outside_reading_scores JOIN ({RESOLVED_LABELS}) USING (bookingid)",
    "row_prob",
)

TOP_SCORED_READINGS = f"""
SELECT ranked.*, {nan_to_null_sql("second")} AS second, {nan_to_null_sql("speed")} AS speed
FROM (
    SELECT bookingid, row_number() OVER (PARTITION BY bookingid ORDER BY row_prob DESC, row_no)::INT AS score_rank,
           row_no, row_prob
    FROM outside_reading_scores WHERE NOT isnan(row_prob)
) ranked LEFT JOIN readings USING (row_no)
WHERE score_rank <= 5
"""

COUNTED_TOP_SCORES = f"""
SELECT bookingid, len(scores) AS scored_readings, {expand_template("coalesce(scores[@], 0) AS val_@", range(1, 6))}
FROM (
    SELECT bookingid, list(row_prob ORDER BY row_prob DESC) AS scores
    FROM outside_reading_scores WHERE NOT isnan(row_prob) GROUP BY bookingid
)
"""

TOP_SCORES = f"SELECT * EXCLUDE (scored_readings) FROM ({COUNTED_TOP_SCORES})"

UNSAFE_EPISODES = f"""
WITH marked AS (
    SELECT r.*, row_prob, coalesce({nan_to_null_sql("row_prob")} > 0.5, false) AS flagged
    FROM ({cleaned_readings_sql()}) r LEFT JOIN outside_reading_scores USING (row_no)
), opened AS (
    SELECT *, flagged AND NOT lag(flagged, 1, false) OVER (PARTITION BY bookingid ORDER BY second, row_no) AS opens
    FROM marked
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bookingid ORDER BY second, row_no) AS episode_no,
           avg(flagged::INT) OVER (PARTITION BY bookingid) AS share
    FROM opened
)
SELECT bookingid, episode_no, count(*) AS reading_rows, min(second) AS second_min, max(second) AS second_max,
       max(speed) AS speed_max, max(row_prob) AS peak_prob, max(share) AS trip_flagged_share
FROM numbered WHERE flagged GROUP BY bookingid, episode_no
"""
