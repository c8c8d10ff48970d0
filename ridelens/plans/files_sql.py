"""The file queries in DuckDB SQL, which parse the raw text in the `data_files` table."""

from ridelens.analysis.drift import DATASET_SIDES
from ridelens.operators.features import TRIP_FEATURES
from ridelens.plans.evaluation_sql import TRIP_PREDICTIONS
from ridelens.plans.files import PATH_PATTERNS
from ridelens.plans.signals_sql import expand_template
from ridelens.plans.trips_sql import features
from ridelens.schema import READING_COLUMNS, SENSORS


def _matching_files_sql(pattern: str) -> str:
    """Build SQL to select files by glob. DuckDB wildcards also match slashes and leading dots, hence the extra filters."""
    return f"""
    SELECT * FROM data_files WHERE file_path GLOB '{pattern}' AND NOT contains('/' || file_path, '/.')
        AND len(string_split(file_path, '/')) = {len(pattern.split("/"))}"""


def _split_lines_sql(pattern: str) -> str:
    """Build SQL to split non-empty lines into `fields`, with the column `names` from each file's header (line 1)."""
    return rf"""
    WITH files AS (
        SELECT file_path, regexp_split_to_array(ltrim(file_text, chr(65279)), '\r?\n') AS texts FROM ({_matching_files_sql(pattern)})
    ), raw AS (
        SELECT file_path, unnest(texts) AS line, generate_subscripts(texts, 1) AS place FROM files
    ), split AS (
        SELECT file_path, place, line,
               [trim(t) FOR t IN regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)] AS tokens,
               [trim(if(regexp_full_match(t, '".*"'), replace(t[2:-2], '""', '"'), t)) FOR t IN tokens] AS fields
        FROM raw WHERE line <> ''
    )
    SELECT file_path, line, fields, row_number() OVER file AS line_no,
           first([lower(f) FOR f IN fields]) OVER file AS names
    FROM split WINDOW file AS (PARTITION BY file_path ORDER BY place)"""


def _parsed_lines_sql(pattern: str, columns: tuple[str, ...]) -> str:
    """Build SQL to parse non-header lines into typed columns, with a `good` flag marking valid lines."""
    field_expr = "fields[list_position(names, '@')]"
    text_columns = expand_template(
        f"if(lower({field_expr}) IN ('', 'nan', 'na', 'null'), NULL, {field_expr}) AS @_text",
        ("bookingid", *columns),
    )
    numeric_check = r"coalesce(regexp_full_match(@_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), true)"
    return rf"""
    SELECT file_path, line_no, line, try_cast(bookingid_text AS BIGINT) AS bookingid,
           {expand_template("try_cast(@_text AS DOUBLE) AS @", columns)},
           len(fields) <= len(names) AND bookingid IS NOT NULL AND regexp_full_match(bookingid_text, '[+-]?\d+')
               AND {expand_template(numeric_check, columns, " AND ")} AS good
    FROM (SELECT *, {text_columns} FROM ({_split_lines_sql(pattern)}) WHERE line_no > 1)"""


def _readings_sql(pattern: str) -> str:
    return f"SELECT file_path, {expand_template('@', READING_COLUMNS)} FROM ({_parsed_lines_sql(pattern, SENSORS)}) WHERE good"


_FEATURE_LINES = _parsed_lines_sql("features/*.csv", SENSORS)

FOLDER_READINGS = _readings_sql("features/*.csv")

READINGS_BY_PATTERN = " UNION ALL ".join(
    f"SELECT '{pattern}' AS pattern, * FROM ({_readings_sql(pattern)})"
    for pattern in PATH_PATTERNS
)

BAD_LINES = f"SELECT file_path, line AS bad_line FROM ({_FEATURE_LINES}) WHERE NOT good"

NUMBERED_FOLDER_READINGS = f"""
SELECT row_number() OVER (ORDER BY file_path, line_no) AS row_no, * FROM ({_FEATURE_LINES}) WHERE good
"""

FEATURE_DRIFT = f"""
WITH delivered AS MATERIALIZED ({NUMBERED_FOLDER_READINGS}), sides AS MATERIALIZED (
    SELECT side, feature, if(isfinite(given), given, NULL) AS value
    FROM (SELECT 'train' AS side, * FROM ({features()}) UNION ALL SELECT 'delivered', * FROM ({features("delivered")}))
    UNPIVOT INCLUDE NULLS (given FOR feature IN ({expand_template("@", TRIP_FEATURES)}))
), gaps AS (
    SELECT point.feature,
           avg((other.value <= point.value)::INT) FILTER (other.side = point.side)
           - avg((other.value <= point.value + 1e-9)::INT) FILTER (other.side <> point.side) AS gap
    FROM (SELECT DISTINCT * FROM sides) point JOIN sides other USING (feature)
    GROUP BY point.feature, point.side, point.value
)
SELECT feature, {expand_template("count(value) FILTER (side = '@') AS @_trips", DATASET_SIDES)},
       {expand_template("count(*) FILTER (side = '@' AND value IS NULL) AS @_unusable", DATASET_SIDES)},
       {expand_template("median(value) FILTER (side = '@') AS @_median", DATASET_SIDES)},
       (SELECT max(gap) FROM gaps WHERE gaps.feature = listed.feature) AS ks_distance
FROM unnest([{expand_template("'@'", TRIP_FEATURES)}]) listed(feature) LEFT JOIN sides USING (feature) GROUP BY listed.feature
"""

TRIPS_OF_FIRST_FILES = f"""
SELECT bookingid, count(*) AS reading_rows, min(second) AS second_min, max(second) AS second_max
FROM ({FOLDER_READINGS}) SEMI JOIN ({_matching_files_sql("features/*.csv")} ORDER BY file_path LIMIT 2) USING (file_path)
GROUP BY bookingid
"""

FILE_AUDIT = f"""
WITH headers AS (
    SELECT file_path, coalesce(names, []) AS found, [{expand_template("'@'", READING_COLUMNS)}] AS expected
    FROM ({_matching_files_sql("features/*.csv")})
    LEFT JOIN (FROM ({_split_lines_sql("features/*.csv")}) WHERE line_no = 1) USING (file_path)
)
SELECT file_path, count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines,
       count(DISTINCT bookingid) FILTER (good) AS trips,
       list_sort([name FOR name IN expected IF NOT list_contains(found, name)]) AS missing_columns,
       list_sort([name FOR name IN found IF NOT list_contains(expected, name)]) AS unknown_columns,
       found = expected AS standard_header
FROM headers LEFT JOIN ({_FEATURE_LINES}) USING (file_path) GROUP BY file_path, found, expected
"""

FOLDER_LABELS = f"""
SELECT bookingid, max(label)::INT AS label, count(*) AS label_rows
FROM ({_parsed_lines_sql("labels/*.csv", ("label",))}) WHERE good AND label IN (0, 1) GROUP BY bookingid
"""

PREDICTION_LINES = f"SELECT *, row_number() OVER (ORDER BY bookingid) AS line_no FROM ({TRIP_PREDICTIONS})"
