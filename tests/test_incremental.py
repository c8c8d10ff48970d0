"""Tests for incremental trip table merges: upserting only affected trips, idempotency and failure recovery."""

import pytest
from pyspark.sql import functions as F

from ridelens.jobs import incremental
from ridelens.jobs.incremental import IncrementalTripTable
from ridelens.sources.versions import KeyedTable
from tests.support import get_physical_plan, create_readings_df, settings


def speeds_in_input_order(readings):
    ordered = F.sort_array(F.collect_list(F.struct("row_no", "speed")))
    return readings.groupBy("bookingid").agg(ordered["speed"].alias("speeds"))


@pytest.fixture
def open_table(spark, tmp_path):
    initial_df = create_readings_df(
        spark, row_no=[5, 6], bookingid=[1, 2], speed=[10, 20]
    )
    return lambda: IncrementalTripTable(
        spark, str(tmp_path), speeds_in_input_order, initial_df
    )


@pytest.fixture
def monday(spark):
    return create_readings_df(spark, bookingid=[2, 3], speed=[21, 30])


def test_merge_is_idempotent_and_writes_only_affected_trips(spark, open_table, monday):
    for _ in range(2):
        open_table().merge(monday, "monday")
    _, merged_version = open_table().table.history()
    assert sorted(
        row.bookingid for row in spark.read.parquet(merged_version.path).collect()
    ) == [2, 3]
    report = (
        open_table()
        .merge_report("monday")
        .select("bookingid", "speeds", "previous.speeds", "merge_action")
    )
    assert sorted(report.collect()) == [
        (1, [10], [10], "unchanged"),
        (2, [20, 21], [20], "updated"),
        (3, [30], None, "inserted"),
    ]


def test_merge_into_new_table_inserts_all_trips(spark, tmp_path, monday):
    table = IncrementalTripTable(spark, str(tmp_path), speeds_in_input_order)
    table.merge(monday, "monday")
    assert [row.merge_action for row in table.merge_report("monday").collect()] == [
        "inserted"
    ] * 2


def test_interrupted_merge_can_be_retried(open_table, monday, monkeypatch):
    open_table().build()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(KeyedTable, "upsert", None)
        open_table().merge(monday, "monday")
    assert dict(open_table().table.read().collect()) == {1: [10], 2: [20]}
    open_table().merge(monday, "monday")
    assert dict(open_table().table.read().collect()) == {1: [10], 2: [20, 21], 3: [30]}


@pytest.fixture
def joined(monkeypatch):
    """Capture the readings each merge passes to its exact join, the first step that shuffles them."""
    captured, keep_trips = [], incremental.keep_trips
    monkeypatch.setattr(
        incremental,
        "keep_trips",
        lambda df, trips: captured.append(df) or keep_trips(df, trips),
    )
    return captured


def test_merge_prefilters_unaffected_readings_before_shuffle(spark, tmp_path, joined):
    initial_df = create_readings_df(spark, bookingid=[i // 4 for i in range(20_000)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table = IncrementalTripTable(
            spark, str(tmp_path), speeds_in_input_order, initial_df
        )
        table.merge(create_readings_df(spark, bookingid=range(0, 5000, 50)), "monday")
        assert "SortMergeJoin" not in get_physical_plan(joined[0])
    assert 500 <= joined[0].count() <= 520


def test_merge_selects_affected_readings_without_shuffling_or_copying(
    spark, tmp_path, monday
):
    def compute_spy(readings):
        captured.append((get_physical_plan(readings), readings.inputFiles()))
        return speeds_in_input_order(readings)

    captured = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        IncrementalTripTable(spark, str(tmp_path), compute_spy).merge(monday, "monday")
    ((plan, files),) = captured
    assert "SortMergeJoin" not in plan
    assert files and all(f"{tmp_path}/deliveries/" in path for path in files)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_keep_trips_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("ridelens.operators.slicing.MAX_BROADCAST_ROWS", broadcast_rows)
    df = create_readings_df(spark, bookingid=[1, 1, 2, None, 3])
    keys_df = create_readings_df(spark, bookingid=[1, 3, 3, 4, None])
    filtered_df = incremental.keep_trips(df, keys_df)
    assert filtered_df.columns == df.columns
    assert sorted(filtered_df.select("row_no", "bookingid").collect()) == [
        (0, 1),
        (1, 1),
        (4, 3),
    ]


def test_merge_reads_only_deliveries_containing_affected_trips(spark, tmp_path, joined):
    for day, trip_ids in enumerate([[1, 9], [5], [9, 2], []]):
        IncrementalTripTable(spark, str(tmp_path), speeds_in_input_order).merge(
            create_readings_df(spark, bookingid=trip_ids), str(day)
        )
    assert {path.split("/")[-2] for path in joined[2].inputFiles()} == {
        "v000001",
        "v000003",
    }


def test_merges_accumulate_and_ignore_replayed_deliveries(spark, open_table, monday):
    table = open_table()
    table.merge(monday, "monday")
    table.merge(create_readings_df(spark, bookingid=[4, 1], speed=[40, 11]), "tuesday")
    table.merge(
        create_readings_df(spark, bookingid=[3, 4], speed=[31, 41]), "wednesday"
    )
    table.merge(monday, "monday")
    assert dict(table.table.read().collect()) == {
        1: [10, 11],
        2: [20, 21],
        3: [30, 31],
        4: [40, 41],
    }
