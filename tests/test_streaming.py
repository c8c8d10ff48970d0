"""Test that streaming jobs keep exactly-once semantics when restarted with new input."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from ridelens.models.store import ModelStore
from ridelens.sources.delivery import DataFolder, LandingZone
from ridelens.sources.tables import create_literal_table
from ridelens.streaming import trips
from ridelens.streaming.ingest import ingest_files
from ridelens.streaming.runner import replay_as_stream
from tests.support import LABEL_SCHEMA, collect_column, create_readings_df


def crash_after_one_batch(job):
    """Fail the job after a micro-batch is written but before Spark commits it, so it is replayed on restart."""

    def write_then_fail(batch_df, tag):
        job.take_batch(batch_df, tag)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        replace(job, take_batch=write_then_fail).catch_up()
    return sorted(job.result().collect())


@pytest.fixture
def across_a_crash(spark, tmp_path):
    """Provide a helper that crashes a job on one batch, restarts it with another, and returns both runs' results."""

    def crash_and_restart(job_factory, first_df, second_df):
        def append_input_and_build_job(df):
            df.write.mode("append").parquet(str(tmp_path / "in"))
            return job_factory(
                spark.readStream.schema(df.schema).parquet(str(tmp_path / "in")),
                str(tmp_path / "job"),
            )

        return crash_after_one_batch(append_input_and_build_job(first_df)), sorted(
            append_input_and_build_job(second_df).catch_up().collect()
        )

    return crash_and_restart


def test_unsafe_label_is_never_overwritten(spark, across_a_crash):
    first_df, second_df = (
        create_literal_table(spark, rows, LABEL_SCHEMA)
        for rows in ([(1, 1), (2, 0)], [(1, 0), (3, None)])
    )
    before, after = across_a_crash(trips.live_labels, first_df, second_df)
    assert before == [(1, 1, 1, False), (2, 0, 1, False)]
    assert after == [(1, 1, 2, True), (2, 0, 1, False)]


def test_alert_is_emitted_immediately_and_updated_by_late_data(spark, across_a_crash):
    first_df = create_readings_df(spark, second=[90, 95], speed=[12, 10])
    second_df = create_readings_df(spark, second=[61], speed=[14])
    thresholds = trips.AlertThresholds(speed=10)
    before, after = across_a_crash(
        lambda stream, path: trips.build_alert_job(stream, path, thresholds),
        first_df,
        second_df,
    )
    assert before == [(1, 1, "speeding", 1, 90, 12)]
    assert after == [(1, 1, "speeding", 2, 61, 14)]


def test_streaming_summaries_match_batch_result(spark, across_a_crash):
    first_df = create_readings_df(spark, acceleration_x=[1, 2], gyro_x=[1, 1])
    second_df = create_readings_df(spark, acceleration_x=[6], gyro_x=[4])
    _, (after,) = across_a_crash(trips.live_summaries, first_df, second_df)
    assert tuple(after) == pytest.approx(
        tuple(trips.summarize_trips(first_df.union(second_df)).first())
    )


def test_uses_rocksdb_state_store(spark, tmp_path):
    label_stream = replay_as_stream(create_literal_table(spark, [(1, 1)], LABEL_SCHEMA))
    query = trips.live_labels(label_stream, str(tmp_path)).start(availableNow=True)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics


def test_zero_padding_does_not_displace_top_scores(spark, across_a_crash):
    batches = ([(1, -0.5), (1, 0.9)], [(1, 0.9), (1, -0.25)])
    first_df, second_df = (
        create_literal_table(spark, rows, "bookingid bigint, row_prob double")
        for rows in batches
    )
    _, after = across_a_crash(trips.live_top_scores, first_df, second_df)
    assert after == [(1, 4, 0.9, 0.9, -0.25, -0.5, 0)]


def test_scores_use_all_accumulated_readings_in_input_order(
    spark, small_folder, across_a_crash
):
    forest = ModelStore(spark, small_folder).load("forest", "rf")
    first_df = create_readings_df(
        spark, row_no=[5, 6], second=[900, 0], speed=[30, 29], gyro_x=[0, 1]
    )
    second_df = create_readings_df(
        spark, row_no=[1, 2], second=[900, 4], speed=[1, 2], acceleration_x=[9, -9]
    )
    before, after = across_a_crash(
        lambda stream, path: trips.build_scoring_job(stream, forest, path),
        first_df,
        second_df,
    )
    assert before == [(1, 2, forest.predict(first_df).first().prediction)]
    assert after == [
        (1, 4, forest.predict(first_df.union(second_df)).first().prediction)
    ]


def test_files_are_ingested_exactly_once_regardless_of_mtime(spark, tmp_path):
    def build_job():
        return ingest_files(
            DataFolder(spark, str(tmp_path)).feature_files(), str(tmp_path / "job")
        )

    (tmp_path / "features").mkdir()
    (tmp_path / "features" / "a.csv").write_text("bookingID,Speed\n1,1\n1,fast\n")
    assert len(crash_after_one_batch(build_job())) == 1
    (tmp_path / "features" / "b.csv").write_text("Speed,bookingID\n2,1\n")
    os.utime(tmp_path / "features" / "b.csv", (10**9, 10**9))
    assert collect_column(build_job().catch_up(), "speed") == [1, 2]
    assert DataFolder(spark, str(tmp_path / "job")).readings().count() == 2
    assert LandingZone(spark, str(tmp_path / "job")).bad_lines().collect() == [
        ("features/a.csv", "1,fast")
    ]


def test_underscore_prefixed_files_are_ingested_exactly_once(spark, tmp_path):
    (tmp_path / "features").mkdir()
    for i, name in enumerate(["_a.csv", "b.csv", "_c=d.csv"]):
        (tmp_path / "features" / name).write_text(f"bookingID\n{i}\n")
        ingested_df = ingest_files(
            DataFolder(spark, str(tmp_path)).feature_files(), str(tmp_path / "job")
        ).catch_up()
        assert collect_column(ingested_df, "bookingid") == list(range(i + 1))
