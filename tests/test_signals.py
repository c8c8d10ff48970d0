"""Test per-reading signals and trip features against hand-calculated values."""

import math

import pytest
from pyspark.sql import functions as F

from ridelens.operators import enrich, readings
from ridelens.operators.features import (
    TRIP_FEATURES,
    aggregate_trips,
    select_features,
    trip_features,
)
from ridelens.operators.kinematics import resample_speed, summarize_turns
from ridelens.operators.sequences import CHANNELS, build_trip_sequences
from ridelens.schema import MissingColumnsError
from ridelens.sources.tables import read_table
from tests.support import assert_same_rows, collect_column, create_readings_df

NAN, INF = math.nan, math.inf


@pytest.fixture
def worked_trip(spark):
    """Return a trip with four out-of-order readings; `row_no` gives their chronological order."""
    return create_readings_df(
        spark,
        row_no=[3, 1, 4, 2],
        second=[3, 0, 4, 1],
        bearing=[20, 10, 200, 340],
        speed=[8, 0, 5, 2],
        accuracy=[5, 3, 6, 4],
        acceleration_x=[6, 0, 3, 3],
        acceleration_z=[3, 3, 3, 3],
        gyro_x=[3, 1, 6, 2],
    )


def test_signals_match_hand_calculated_values(worked_trip):
    rows = sorted(enrich.enrich(worked_trip).collect())
    expected = {
        "sequence": [1, 2, 3, 4],
        "gyro_x_stable": [3, 3, 3, 3],
        "gyro_x_filtered": [-2, -1, 0, 3],
        "acceleration_x_gravity": [3, 3, 3, 4],
        "acceleration_x_gravity_diff": [-3, 0, 3, -1],
        "orientation_theta": [90, 90, 90, 106.260205],
        "orientation_phi": [90, 90, 90, 106.260205],
        "second_diff": [0, 1, 2, 1],
        "bearing_diff": [0, 150, -140, 180],
        "bearing_dps": [0, 150, -70, 180],
        "speed_dps": [0, 2, 3, -3],
        "accuracy_sum": [3, 7, 9, 11],
    }
    for name, values in expected.items():
        assert [row[name] for row in rows] == pytest.approx(values), name


def test_features_match_hand_calculated_values(worked_trip):
    trip = trip_features(worked_trip).first()
    assert trip.gyro_filtered_magnitude_std == pytest.approx(1.290994)
    assert (trip.speed_dps_max, trip.sequence_max, trip.second_sequence_ratio) == (
        3,
        4,
        1,
    )
    assert aggregate_trips(enrich.enrich(worked_trip)).first() == trip


def test_shortest_wrap_returns_signed_turn_angle(worked_trip):
    assert collect_column(
        enrich.enrich_differences(worked_trip, wrap="shortest"), "bearing_diff"
    ) == [0, -30, 40, 180]
    assert summarize_turns(worked_trip).first()[1:] == (3, 2, 250, 180)
    with pytest.raises(ValueError, match="unknown bearing wrap"):
        enrich.enrich_differences(worked_trip, wrap="none")


def test_rates_are_infinite_for_duplicate_timestamps_and_zero_for_missing_values(spark):
    trip_df = create_readings_df(
        spark, second=[0, 0, 0, 0, 1, 2], speed=[1, 2, 2, 1, NAN, 5]
    )
    assert collect_column(enrich.enrich_differences(trip_df), "speed_dps") == [
        0,
        INF,
        0,
        -INF,
        0,
        0,
    ]


def test_orientation_with_planar_or_zero_gravity_vector(spark):
    trips_df = create_readings_df(
        spark, bookingid=[1, 2, 3], acceleration_x=[3, 3, 0], acceleration_z=[0, -3, 0]
    )
    assert collect_column(enrich.enrich_acceleration(trips_df), "orientation_phi") == [
        180,
        -90,
        None,
    ]


def test_even_smoothing_window_includes_extra_preceding_row(spark):
    trip_df = create_readings_df(spark, second=range(4), acceleration_x=[0, 4, 8, 20])
    assert collect_column(
        enrich.enrich_acceleration(trip_df, smoothing=2), "acceleration_x_gravity"
    ) == [0, 2, 6, 14]
    assert collect_column(
        enrich.enrich_acceleration(trip_df, smoothing=1), "acceleration_x_gravity"
    ) == [0, 4, 8, 20]


def test_existing_bias_and_filtered_columns_are_preserved(worked_trip):
    precomputed_columns = {"gyro_x_stable": F.lit(1.0), "gyro_y_filtered": F.lit(4.0)}
    calibrated_df = enrich.enrich_gyro(worked_trip.withColumns(precomputed_columns))
    assert collect_column(calibrated_df, "gyro_x_filtered") == [0, 1, 2, 5]
    assert collect_column(calibrated_df, "gyro_filtered_magnitude")[0] == 4


def test_single_reading_has_null_stddev(spark):
    trip = trip_features(create_readings_df(spark, second=[5], speed=[9])).first()
    assert (
        trip.speed_dps_max,
        trip.gyro_filtered_magnitude_std,
        trip.second_sequence_ratio,
    ) == (0, None, 5)


def test_sequences_are_left_truncated_and_left_padded(spark):
    trips_df = create_readings_df(
        spark,
        bookingid=[1, 1, 2, 2, 2, 2],
        second=range(6),
        speed=[35, 70, 35, 70, 105, 140],
    )
    speed_index = CHANNELS.index("speed")
    rows = sorted(build_trip_sequences(trips_df, length=3).collect())
    assert [row.kept_readings for row in rows] == [2, 3]
    assert [[step[speed_index] for step in row.matrix] for row in rows] == [
        [0, 1, 2],
        [2, 3, 4],
    ]


def test_resampling_interpolates_only_short_gaps(spark):
    trip_df = create_readings_df(
        spark, second=[-1, 3, 3, 34, 35], speed=[0, 6, 10, 7, 1]
    )
    assert sorted(row[1:] for row in resample_speed(trip_df).collect()) == [
        (0, 2),
        (2, 6),
        (34, 7),
    ]


def test_error_lists_missing_columns(worked_trip):
    with pytest.raises(MissingColumnsError, match="gyro_y, speed"):
        enrich.enrich(worked_trip.drop("speed", "gyro_y"))


def test_column_names_are_case_insensitive(worked_trip):
    mixed_case_df = worked_trip.withColumnsRenamed(
        {"bookingid": "bookingID", "speed": "Speed", "bearing": "Bearing"}
    )
    assert trip_features(mixed_case_df).first() == trip_features(worked_trip).first()


def test_features_are_order_independent_without_row_numbers(
    spark, awkward_folder, tiny_slices
):
    unnumbered_df = read_table(spark, awkward_folder, "readings").drop("row_no")
    shuffled_df = unnumbered_df.repartition(5, "speed").sortWithinPartitions("bearing")
    assert_same_rows(
        trip_features(shuffled_df).toArrow(), trip_features(unnumbered_df).toArrow()
    )


def test_reading_lookup_and_preview(worked_trip):
    assert [
        row.second for row in readings.get_trip_readings(worked_trip, 1).collect()
    ] == [0, 1, 3, 4]
    assert readings.get_trip_readings(worked_trip, 404).isEmpty()
    assert [
        row.second for row in readings.preview_readings(worked_trip, 2).collect()
    ] == [0, 1]
    assert collect_column(readings.get_last_readings(worked_trip, 2), "second") == [
        3,
        4,
    ]


def test_selects_features_by_list_or_regex():
    assert select_features(TRIP_FEATURES, "max|std|ratio") == list(TRIP_FEATURES)
    assert select_features(TRIP_FEATURES, "^speed") == ["speed_max", "speed_dps_max"]
    assert select_features(TRIP_FEATURES, ["second_max"]) == ["second_max"]
    for selector in ("altitude", ["altitude_max"]):
        with pytest.raises(ValueError, match="altitude"):
            select_features(TRIP_FEATURES, selector)
