"""Joins on the trip id. Joins involving readings are salted to handle the skew from very long trips."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.numeric import total
from ridelens.operators.labels import resolve_labels, resolve_predictions
from ridelens.operators.slicing import broadcast_if_small, salted_join
from ridelens.schema import LABEL, TRIP_ID

JOIN_CARDINALITIES = ("1:1", "m:1")


class CardinalityError(ValueError):
    """A side of a join that must be unique has duplicate trip ids."""


def get_trip_ids(rows: DataFrame) -> DataFrame:
    """Return the distinct trip ids."""
    return rows.select(TRIP_ID).distinct()


def count_rows_per_trip(rows: DataFrame, count_col: str = "reading_rows") -> DataFrame:
    """Return the row count for each trip."""
    return rows.groupBy(TRIP_ID).agg(F.count("*").alias(count_col))


def keep_trips(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the rows whose trip id is in `trips` (a semi join).

    If few trips are excluded, as after a prefilter, their ids are broadcast to avoid shuffling `rows`.
    """
    # Spark would push an anti join below the `distinct`, sending all keys of a long trip to one task.
    flagged_ids_df = get_trip_ids(rows).join(
        get_trip_ids(trips).withColumn("_kept", F.lit(True)), TRIP_ID, "left"
    )
    excluded_ids_df = broadcast_if_small(
        flagged_ids_df.filter(F.isnull("_kept")).select(TRIP_ID)
    )
    if excluded_ids_df is None:
        return salted_join(rows, get_trip_ids(trips), [TRIP_ID], "left_semi").select(
            *rows.columns
        )
    return (
        rows.filter(F.isnotnull(TRIP_ID))
        .join(excluded_ids_df, TRIP_ID, "left_anti")
        .select(*rows.columns)
    )


def drop_trips(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the rows whose trip id is not in `trips` (an anti join)."""
    return salted_join(rows, get_trip_ids(trips), [TRIP_ID], "left_anti").select(
        *rows.columns
    )


def label_trips(trips: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Add the resolved label to a table with one row per trip; `how="left"` keeps unlabelled trips."""
    return trips.join(resolve_labels(labels), TRIP_ID, how)


def label_readings(rows: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Add the trip's resolved label to each reading; `how="left"` keeps unlabelled readings."""
    return salted_join(rows, resolve_labels(labels), [TRIP_ID], how)


def label_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per predicted trip with its prediction and label, either of which may be null."""
    return label_trips(resolve_predictions(predictions), labels, "left")


def combine_features(*feature_dfs: DataFrame) -> DataFrame:
    """Inner-join tables with one row per trip on the trip id, never by row position."""
    return reduce(lambda left, right: left.join(right, TRIP_ID), feature_dfs)


def find_unmatched_trips(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the trips that training would drop: those with readings but no label, or a label but no readings."""
    has_no_readings = F.col("reading_rows").isNull()
    unmatched_df = label_trips(count_rows_per_trip(readings), labels, "full").filter(
        has_no_readings | F.col(LABEL).isNull()
    )
    problem = F.when(has_no_readings, "no_readings").otherwise("no_label")
    return unmatched_df.select(
        TRIP_ID, problem.alias("problem"), "reading_rows", LABEL
    ).fillna({"reading_rows": 0})


def build_cardinality_report(
    left: DataFrame, right: DataFrame, cardinality: str
) -> DataFrame:
    """Summarise a planned "1:1" or "m:1" join in one row: duplicate keys per side, output row count and pass/fail.

    Only per-trip counts are joined, so the check stays cheap however much the actual join would fan out.
    """
    if cardinality not in JOIN_CARDINALITIES:
        raise ValueError(
            f"unknown relation {cardinality!r}; choose from {', '.join(JOIN_CARDINALITIES)}"
        )
    count_dfs = [
        count_rows_per_trip(df.dropna(subset=TRIP_ID), name)
        for df, name in ((left, "lefts"), (right, "rights"))
    ]
    left_count = F.col("lefts")
    right_count = F.col("rights")
    left_duplicates = F.count_if(left_count > 1)
    right_duplicates = F.count_if(right_count > 1)
    violations = (
        left_duplicates + right_duplicates if cardinality == "1:1" else right_duplicates
    )
    joined_df = count_dfs[0].join(count_dfs[1], TRIP_ID, "full")
    return joined_df.agg(
        left_duplicates.alias("left_repeated_keys"),
        right_duplicates.alias("right_repeated_keys"),
        total(left_count * right_count).alias("joined_rows"),
        (violations == 0).alias("passes"),
    )


def check_cardinality(left: DataFrame, right: DataFrame, cardinality: str) -> None:
    """Raise `CardinalityError` unless joining the two tables on the trip id has the given cardinality."""
    report = build_cardinality_report(left, right, cardinality).first()
    if not report.passes:
        raise CardinalityError(
            f"join is not {cardinality}: {report.left_repeated_keys} trip(s) repeat on the left "
            f"and {report.right_repeated_keys} on the right"
        )


def check_unique_trips(df: DataFrame, table_name: str) -> None:
    """Raise `CardinalityError` on a duplicate trip id. Checks the "1" side of "m:1" without scanning readings."""
    duplicate = (
        count_rows_per_trip(df.dropna(subset=TRIP_ID), "rows")
        .filter(F.col("rows") > 1)
        .first()
    )
    if duplicate:
        raise CardinalityError(
            f"trip {duplicate[0]} has {duplicate[1]} rows in {table_name}, where one is allowed"
        )


def checked_join(
    left: DataFrame, right: DataFrame, cardinality: str, how: str = "inner"
) -> DataFrame:
    """Validate with `check_cardinality`, then join on the trip id."""
    check_cardinality(left, right, cardinality)
    return salted_join(left, right, [TRIP_ID], how)
