"""Test model inputs when some trips are long enough to be sliced."""

import pytest
from pyspark.sql import functions as F

from ridelens.models.inputs import build_trip_inputs
from ridelens.operators.enrich import add_numbered_signals_by_trip_size
from tests.support import (
    TINY_SLICES_CONF,
    assert_same_rows,
    get_physical_plan,
    create_readings_df,
    settings,
)


def create_long_trip_df(spark, long_trip_id):
    trip_ids = [long_trip_id] * 260 + [1, 2, 2, 3, 3, 3, None, None]
    values = [float(i * 7 % 31) for i in range(len(trip_ids))]
    return create_readings_df(
        spark,
        bookingid=trip_ids,
        second=values,
        speed=values[::-1],
        gyro_x=values,
        acceleration_x=values,
    )


@pytest.mark.parametrize(("key", "features"), [(9, True), (9, False), (None, True)])
def test_slicing_does_not_change_model_inputs(spark, key, features):
    expected = build_trip_inputs(create_long_trip_df(spark, key), features).toArrow()
    with settings(spark, TINY_SLICES_CONF):
        assert_same_rows(
            build_trip_inputs(create_long_trip_df(spark, key), features).toArrow(),
            expected,
        )


def test_short_trip_sequences_are_aggregated_without_extra_shuffle(spark, tiny_slices):
    readings_df = create_long_trip_df(spark, 9)
    trip_ids_by_size = [
        df.agg(F.sort_array(F.collect_set("bookingid"))).first()[0]
        for df in add_numbered_signals_by_trip_size(readings_df)
    ]
    assert trip_ids_by_size == [[1, 2, 3], [9]]
    post_window_plan, _ = get_physical_plan(build_trip_inputs(readings_df)).split(
        "- Window [", 1
    )
    assert "collect_list" in post_window_plan and "Exchange" not in post_window_plan
