"""The label queries in DuckDB SQL."""

RESOLVED_LABELS = """
SELECT bookingid, max(label) AS label FROM trip_labels
WHERE bookingid IS NOT NULL AND label IN (0, 1) GROUP BY bookingid
"""

TRIP_SIZES = (
    "SELECT bookingid, count(*) AS reading_rows FROM readings GROUP BY bookingid"
)

LABEL_BALANCE = f"""
WITH resolved AS ({RESOLVED_LABELS}),
counted AS (
    SELECT k.label,
           (SELECT count(*) FROM trip_labels t WHERE t.label = k.label) AS label_rows,
           (SELECT count(*) FROM resolved r WHERE r.label = k.label) AS trips
    FROM (VALUES (0), (1)) k(label)
)
SELECT *, trips / nullif((SELECT count(*) FROM resolved), 0) AS trip_share FROM counted
"""

DUPLICATE_LABELS = """
SELECT bookingid, count(*) AS label_rows,
       count(*) FILTER (label = 0) AS safe_rows, count(*) FILTER (label = 1) AS unsafe_rows,
       safe_rows > 0 AND unsafe_rows > 0 AS conflicting
FROM trip_labels WHERE bookingid IS NOT NULL GROUP BY bookingid HAVING count(*) > 1
"""

UNMATCHED_TRIPS = f"""
WITH sizes AS ({TRIP_SIZES}), resolved AS ({RESOLVED_LABELS})
SELECT bookingid, 'no_label' AS problem, reading_rows, NULL::INT AS label
FROM sizes ANTI JOIN resolved USING (bookingid)
UNION ALL
SELECT bookingid, 'no_readings', 0, label FROM resolved ANTI JOIN sizes USING (bookingid)
"""


def _duplicate_key_count_sql(table: str) -> str:
    return f"(SELECT count(bookingid) FROM (SELECT bookingid FROM {table} GROUP BY bookingid HAVING count(*) > 1))"


def _join_check_sql(join_name: str, left_table: str, pass_condition: str) -> str:
    return f"""
    SELECT *, {pass_condition} AS passes FROM (
        SELECT '{join_name}' AS join_name,
               {_duplicate_key_count_sql(left_table)} AS left_repeated_keys, {_duplicate_key_count_sql("trip_labels")} AS right_repeated_keys,
               (SELECT count(*) FROM {left_table} JOIN trip_labels USING (bookingid)) AS joined_rows
    )"""


JOIN_CARDINALITY = f"""
{_join_check_sql("readings_labels", "readings", "right_repeated_keys = 0")}
UNION ALL
{_join_check_sql("scores_labels", "outside_scores", "left_repeated_keys = 0 AND right_repeated_keys = 0")}
"""
