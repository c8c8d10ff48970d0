"""Tests that physical plans minimise shuffles, prune scans and use Python only where a model needs it."""

import re

import pytest

from ridelens.operators.enrich import enrich
from ridelens.operators.features import trip_features
from ridelens.operators.readings import find_largest_trip_id, get_trip_readings
from ridelens.plans import evaluation, exploration, scoring, signals, trips
from ridelens.sources.tables import read_table
from tests.support import TINY_SLICES_CONF, get_physical_plan, settings


def get_shuffle_partitionings(plan):
    return re.findall(r"- Exchange (\w+)", plan)


@pytest.mark.parametrize(
    "query", [trips.trip_features, trips.trip_sequences, trips.trip_profiles]
)
def test_trip_tables_use_one_shuffle_one_sort_and_one_window(
    spark, small_folder, query
):
    plan = get_physical_plan(query(spark, small_folder))
    assert (
        len(get_shuffle_partitionings(plan)),
        plan.count("- Sort ["),
        plan.count("- Window ["),
    ) == (1, 1, 1)
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("operator", "sliced", "scans"),
    [(enrich, False, 2), (enrich, True, 4), (trip_features, True, 3)],
)
def test_operator_scan_count_across_all_jobs(
    spark, small_folder, operator, sliced, scans
):
    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    readings = read_table(spark, small_folder, "readings")
    rows_scanned = spark.sparkContext.accumulator(0)
    with settings(spark, TINY_SLICES_CONF if sliced else {}):
        operator(readings.mapInArrow(count_rows, readings.schema)).collect()
    assert rows_scanned.value == scans * readings.count()


def test_long_trips_add_no_shuffle_to_main_pass(spark, small_folder, tiny_slices):
    plan = get_physical_plan(signals.enriched_readings(spark, small_folder))
    assert (
        len(get_shuffle_partitionings(plan)),
        plan.count("FileScan"),
        plan.count("- Window ["),
    ) == (1, 1, 2)
    assert "NestedLoop" not in plan


def test_label_join_reuses_window_partitioning(spark, small_folder, tiny_slices):
    readings_side, _ = get_physical_plan(
        signals.labelled_readings(spark, small_folder)
    ).split("FileScan", 1)
    assert "SortMergeJoin" in readings_side
    assert len(get_shuffle_partitionings(readings_side)) == 1


def test_stack_scoring_scans_and_computes_embeddings_once(spark, small_folder):
    plan = get_physical_plan(scoring.stack_scores(spark, small_folder))
    assert (
        len(get_shuffle_partitionings(plan)),
        plan.count("FileScan"),
        plan.count("embedding("),
    ) == (1, 1, 1)


@pytest.mark.parametrize(
    "query",
    [signals.trip_previews, evaluation.top_scores_wide, evaluation.top_scored_readings],
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_folder, query):
    assert re.search(
        r"WindowGroupLimit.*Partial", get_physical_plan(query(spark, small_folder))
    )


@pytest.mark.parametrize("query", [evaluation.reading_level_auc, evaluation.roc_curve])
def test_scores_are_not_sorted_in_single_partition(spark, small_folder, query):
    window_subplan = get_physical_plan(query(spark, small_folder)).split(
        "- Window [", 1
    )[1]
    assert "SinglePartition" not in window_subplan


def test_scans_prune_unused_columns(spark, small_folder):
    shares_df = exploration.label_share_by_duration(spark, small_folder)
    assert "struct<bookingid:bigint,second:double>" in get_physical_plan(shares_df)


def test_trip_lookup_uses_predicate_pushdown(spark, small_folder, monkeypatch):
    # Ranking checkpoints its input, which would hide the scan from the plan.
    monkeypatch.setattr("ridelens.operators.ranking.checkpoint", lambda df: df)
    trip_id = find_largest_trip_id(read_table(spark, small_folder, "readings"))
    assert f"EqualTo(bookingid,{trip_id})" in get_physical_plan(
        get_trip_readings(read_table(spark, small_folder, "readings"), trip_id)
    )
