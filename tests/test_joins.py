"""Tests for label resolution, key filtering and cardinality checks for joins on the trip ID."""

import pytest
from ridelens.operators import joins, key_filter
from ridelens.operators.labels import resolve_labels
from ridelens.sources.tables import create_literal_table
from tests.support import LABEL_SCHEMA, collect_column, create_readings_df


@pytest.fixture
def labels(spark):
    return create_literal_table(
        spark, [(7, 0), (7, 1), (8, 0), (None, 1), (None, 0), (9, None)], LABEL_SCHEMA
    )


@pytest.fixture
def readings(spark):
    return create_readings_df(spark, bookingid=[7, 7, 8, 9, 10])


def test_resolve_labels_prefers_unsafe_and_is_idempotent(labels):
    assert sorted(resolve_labels(resolve_labels(labels)).collect()) == [(7, 1), (8, 0)]


def test_keep_trips_and_drop_trips_are_complementary(readings, labels):
    assert collect_column(joins.keep_trips(readings, labels), "bookingid") == [
        7,
        7,
        8,
        9,
    ]
    assert collect_column(joins.drop_trips(readings, labels), "bookingid") == [10]


def test_checked_join_rejects_cardinality_violations(readings, labels):
    assert joins.checked_join(readings, resolve_labels(labels), "m:1").count() == 3
    for right_df, cardinality in ((labels, "m:1"), (resolve_labels(labels), "1:1")):
        with pytest.raises(joins.CardinalityError, match=f"not {cardinality}"):
            joins.checked_join(readings, right_df, cardinality)


@pytest.mark.parametrize("words", [1, key_filter.MAX_WORDS])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    df = spark.range(2000).selectExpr(
        "nullif(id, 1999) AS key", "'mine' AS word", "'mine' AS bits"
    )
    keys_df = spark.range(0, 2000, 4).toDF("key")
    candidate_keys = {
        row.key for row in key_filter.prefilter(df, keys_df, "key").collect()
    }
    assert candidate_keys >= set(range(0, 2000, 4)) and len(candidate_keys) == (
        2000 if words == 1 else 500
    )
    unmatched_rows = key_filter.anti_join_keys(df, keys_df, "key").collect()
    assert len(unmatched_rows) == 1500 and all(
        row.key is None or row.key % 4 for row in unmatched_rows
    )
