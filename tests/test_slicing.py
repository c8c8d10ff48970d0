"""Test that slicing skewed groups preserves results and distributes each large group across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelens.operators import slicing
from ridelens.operators.slicing import (
    SLICE_ID,
    SLICE_ROWS_SETTING,
    Slices,
    lookup_join,
    salted_join,
)
from ridelens.sources.tables import create_literal_table
from tests.support import assert_same_rows, get_physical_plan, settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys (one null), many small groups, and frequent ties and nulls in `at`."""
    rng = random.Random(1)
    groups = [1] * 900 + [None] * 500 + [rng.randrange(2, 200) for _ in range(600)]
    times = [rng.choice([None, 7.0, rng.random()]) for _ in groups]
    rows = [
        (group, timestamp, i, rng.randrange(100))
        for i, (group, timestamp) in enumerate(zip(groups, times))
    ]
    rng.shuffle(rows)
    return create_literal_table(
        spark, rows, "g bigint, at double, row_no bigint, v bigint"
    )


def build_window_columns(window, offset):
    return {
        "around": F.sum("v").over(window.rowsBetween(-offset, offset)),
        "before": F.lag("v", offset).over(window),
    }


@pytest.mark.parametrize(
    ("slice_rows", "reach"), [(1, 0), (1, 1), (5, 2), (150, 2), (150, 40), (10**6, 2)]
)
def test_sliced_windows_match_unsliced_windows(spark, skewed, slice_rows, reach):
    with settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        slices = Slices.plan(skewed, ["g"], ["at", "row_no"], overlap=reach)
    windowed_df = slices.spread(skewed).withColumns(
        build_window_columns(slices.window, reach)
    )
    sliced_df = slices.finish(
        slices.annotate(windowed_df, {"mean": F.avg("v")}, position="place")
    )

    window = Window.partitionBy("g").orderBy(F.asc_nulls_last("at"), "row_no")
    group_columns = {
        "mean": F.avg("v").over(Window.partitionBy("g")),
        "place": F.row_number().over(window),
    }
    assert (slices.marks is None) == (slice_rows == 10**6)
    assert_same_rows(
        sliced_df.toArrow(),
        skewed.withColumns(
            build_window_columns(window, reach) | group_columns
        ).toArrow(),
    )


def test_slices_before_requested_tail_are_pruned(skewed, tiny_slices):
    slices = Slices.plan(skewed, ["g"], ["at", "row_no"])
    tail_df = slices.annotate(
        slices.spread(skewed), {"size": F.count("*")}, position="place", tail=20
    ).filter("g = 1")
    positions = sorted((row.place, row.size) for row in tail_df.collect())
    assert positions[-20:] == [(position, 900) for position in range(881, 901)]
    assert len(positions) < 20 + 8


def test_boundary_page_size_does_not_affect_slices(skewed, tiny_slices, monkeypatch):
    slices = Slices.plan(skewed, ["g"], ["at", "row_no"], overlap=1)
    expected = slices.spread(skewed).toArrow()
    monkeypatch.setattr(slicing, "PAGE_BITS", 2)
    assert_same_rows(slices.spread(skewed).toArrow(), expected)


def test_hot_key_with_constant_timestamp_is_sliced(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") < 100_000, 0)
        .otherwise(F.floor(F.col("id") / 50))
        .alias("g"),
        F.lit(5.0).alias("at"),
        F.col("id").alias("row_no"),
    )
    with settings(spark, {SLICE_ROWS_SETTING: "4000"}):
        slices = Slices.plan(df, ["g"], ["at", "row_no"], overlap=2)
    max_rows, total_rows = (
        slices.spread(df)
        .groupBy("g", SLICE_ID)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert max_rows < 3 * 4000
    assert total_rows < 1.05 * 300_000


def test_slice_size_grows_to_respect_max_slices(skewed, tiny_slices, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_SLICES", 10)
    slices = Slices.plan(skewed, ["g"], ["row_no"])
    assert (
        4
        <= slices.spread(skewed)
        .filter(F.col(SLICE_ID) > 0)
        .select("g", SLICE_ID)
        .distinct()
        .count()
        <= 13
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("numbered", [True, False])
def test_salted_join_matches_unsalted_join(spark, skewed, tiny_slices, how, numbered):
    left_df = skewed if numbered else skewed.drop("row_no")
    right_df = create_literal_table(
        spark,
        [(group, -group) for group in range(1, 300, 2)],
        "g bigint, partner bigint",
    )
    salted_df = salted_join(left_df, right_df, ["g"], how)
    assert f"{SLICE_ID}#" in get_physical_plan(salted_df)
    assert_same_rows(salted_df.toArrow(), left_df.join(right_df, "g", how).toArrow())


def test_lookup_join_uses_sort_merge_join_above_broadcast_limit(
    spark, skewed, tiny_slices, monkeypatch
):
    lookup_df = create_literal_table(
        spark, [(group, -group) for group in range(50)], "g bigint, partner bigint"
    )
    broadcast_join_df = lookup_join(skewed, lookup_df, ["g"], "left")
    monkeypatch.setattr(slicing, "MAX_BROADCAST_ROWS", 49)
    shuffle_join_df = lookup_join(skewed, lookup_df, ["g"], "left")
    assert "SortMergeJoin" not in get_physical_plan(broadcast_join_df)
    assert "SortMergeJoin" in get_physical_plan(shuffle_join_df)
    assert_same_rows(shuffle_join_df.toArrow(), broadcast_join_df.toArrow())
