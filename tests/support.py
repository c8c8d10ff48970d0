"""Helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

from ridelens.operators.slicing import SLICE_ROWS_SETTING
from ridelens.schema import SENSORS
from ridelens.sources.tables import create_literal_table

READING_SCHEMA = "row_no bigint, bookingid bigint, " + ", ".join(
    f"{name} double" for name in SENSORS
)
LABEL_SCHEMA = "bookingid bigint, label int"

# Force small inputs onto the large-data code paths: groups are sliced and shuffle partitions are not coalesced.
TINY_SLICES_CONF = {
    SLICE_ROWS_SETTING: "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}


def create_readings_df(spark, **columns):
    """Create a readings DataFrame from lists of column values. Sensors default to 0 and `bookingid` to 1."""
    num_rows = len(next(iter(columns.values())))
    data = (
        {"row_no": range(num_rows), "bookingid": [1] * num_rows}
        | {name: [0] * num_rows for name in SENSORS}
        | columns
    )
    return create_literal_table(spark, zip(*data.values()), READING_SCHEMA)


def collect_column(df, column, order_by="row_no"):
    """Collect a column's values into a list sorted by `order_by`."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def run_sql(folder, sql):
    """Run a DuckDB query over the Parquet tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and within a float tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, value in row.items():
            assert _is_close(
                value, expected_row[name], tolerance
            ), f"{name} is {value}, not {expected_row[name]}, in {row}"


def assert_matches_sql(df, folder, sql):
    """Assert that `df` matches the result of the reference SQL query."""
    assert_same_rows(df.toArrow(), run_sql(folder, sql))


def compute_pairwise_auc(labels, scores):
    """Compute AUC by comparing all positive-negative pairs. Return None if either class is missing."""
    positives, negatives = (
        [score for label, score in zip(labels, scores) if label == target]
        for target in (1, 0)
    )
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        concordant / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks, as Spark does when their executors are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@contextmanager
def settings(spark, overrides):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sorted_rows(table):
    sort_fields = sorted(table.schema, key=lambda field: "double" in str(field.type))

    def sort_key(row):
        return [
            (
                f"{row[f.name] + 0.0:.6g}"
                if isinstance(row[f.name], float)
                else str(row[f.name])
            )
            for f in sort_fields
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
