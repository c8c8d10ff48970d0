"""Test that samples have exact sizes, contain complete trips, and are independent of partitioning and row order."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from ridelens.operators.ranking import find_kth_smallest, with_rank
from ridelens.plans import evaluation, exploration
from ridelens.plans import sampling as plans
from ridelens.plans.labels_sql import RESOLVED_LABELS
from ridelens.sources.tables import create_literal_table
from tests.support import compute_pairwise_auc, run_sql

RAW_COUNTS_SQL = """
SELECT bookingid, count(*) AS reading_rows,
       (SELECT count(*) FROM trip_labels l WHERE l.bookingid = r.bookingid) AS label_rows,
       max(second) FILTER (NOT isnan(second)) AS second_max
FROM readings r GROUP BY bookingid
"""


def get_raw_counts(folder):
    return {
        row["bookingid"]: row for row in run_sql(folder, RAW_COUNTS_SQL).to_pylist()
    }


def assert_complete_trips(rows, folder, *metrics):
    raw_counts = get_raw_counts(folder)
    assert all(
        row[name] == raw_counts[row.bookingid][name] for row in rows for name in metrics
    )


def ids(spark, count):
    return spark.range(count).select((F.col("id") + 2**40).alias("bookingid"))


def test_order_statistic_with_ties_and_extremes(spark):
    rng = random.Random(3)
    values = [-(2**63), 2**63 - 1, 0, 0, 0] + [
        2**40 + rng.randrange(5000) for _ in range(3000)
    ]
    df = create_literal_table(spark, zip(values), "v bigint")
    for rank in (1, 3, 1500, 3004, 3005):
        assert (
            find_kth_smallest(df, F.col("v"), lambda _: rank)
            == sorted(values)[rank - 1]
        )
    assert find_kth_smallest(df, F.col("v"), lambda _: 0) is None


def test_ranks_are_consecutive_across_range_partitions(spark, tiny_slices):
    ranked = with_rank(spark.range(500).repartition(4), "rank", F.desc("id")).collect()
    assert sorted(map(tuple, (row.asDict().values() for row in ranked))) == [
        (i, 500 - i) for i in range(500)
    ]


def test_trip_sample(spark, medium_folder):
    rows = plans.trip_sample(spark, medium_folder).collect()
    for size, expected in ((100, 100), (6000, len(get_raw_counts(medium_folder)))):
        sampled = sorted(
            (row.bookingid, row.slot) for row in rows if row.sample_size == size
        )
        assert [slot for _, slot in sampled] == list(range(1, expected + 1))
    assert_complete_trips(rows, medium_folder, "reading_rows", "label_rows")


def test_validation_split(spark, awkward_folder, tiny_slices):
    rows = plans.validation_split(spark, awkward_folder).collect()
    assert sorted(row.bookingid for row in rows) == sorted(
        get_raw_counts(awkward_folder)
    )
    assert Counter(row.split for row in rows) == {"train": 27, "validation": 11}
    assert_complete_trips(rows, awkward_folder, "reading_rows", "label_rows")


def test_stable_split_preserves_existing_assignments(spark, medium_folder):
    rows = plans.stable_trip_split(spark, medium_folder).collect()
    existing_trips = get_raw_counts(medium_folder)
    assert all(
        row.first_split
        == (row.second_split if row.bookingid in existing_trips else None)
        for row in rows
    )
    assert abs(
        sum(row.second_split == "validation" for row in rows) / len(rows) - 0.3
    ) < 2 / math.sqrt(len(rows))
    all_readings = run_sql(
        medium_folder,
        "SELECT row_no FROM readings UNION ALL SELECT row_no FROM late_readings",
    )
    assert sum(row.reading_rows for row in rows) == all_readings.num_rows


def test_example_trips_have_matching_series(spark, awkward_folder):
    rows = sorted(plans.example_trips_per_label(spark, awkward_folder).collect())
    labels = {
        row["bookingid"]: row["label"]
        for row in run_sql(awkward_folder, RESOLVED_LABELS).to_pylist()
    }
    assert (
        [labels[row.bookingid] for row in rows]
        == [row.label for row in rows]
        == [0] * 5 + [1] * 5
    )
    assert [row.slot for row in rows] == [1, 2, 3, 4, 5] * 2
    assert_complete_trips(rows, awkward_folder, "reading_rows", "second_max")
    series_counts_df = (
        plans.example_trip_series(spark, awkward_folder).groupBy("bookingid").count()
    )
    assert dict(series_counts_df.collect()) == {
        row.bookingid: 9 * row.reading_rows for row in rows
    }


def test_projection_sample_includes_all_trips_below_limit(spark, awkward_folder):
    sample = sorted(plans.projection_sample(spark, awkward_folder).collect())
    projection = sorted(exploration.trip_projection(spark, awkward_folder).collect())
    assert [tuple(row) for row in sample] == [
        pytest.approx((slot, *row)) for slot, row in enumerate(projection, start=1)
    ]


def test_projection_sample_is_limited_to_2000_trips(spark, large_folder):
    sample = sorted(plans.projection_sample(spark, large_folder).collect())
    projection = {
        row.bookingid: tuple(row)
        for row in exploration.trip_projection(spark, large_folder).collect()
    }
    sampled_ids = sorted({row.bookingid for row in sample})
    assert len(sampled_ids) == 2000 < len(projection)
    expected = [
        pytest.approx((slot, *projection[trip_id]))
        for slot, trip_id in enumerate(sampled_ids, start=1)
    ]
    assert [tuple(row) for row in sample] == expected


def test_random_baseline_is_uniform_and_no_better_than_chance(spark, medium_folder):
    rows = evaluation.random_baseline(spark, medium_folder).collect()
    labels = [row.label for row in rows]
    scores = [row.prediction for row in rows]
    assert all(
        abs(rank / len(rows) - score) < 2.5 / math.sqrt(len(rows))
        for rank, score in enumerate(sorted(scores))
    )
    n_unsafe = labels.count(1)
    n_safe = labels.count(0)
    assert rows[0].auc == pytest.approx(compute_pairwise_auc(labels, scores))
    assert abs(rows[0].auc - 0.5) < 4 * math.sqrt(
        (n_unsafe + n_safe + 1) / (12 * n_unsafe * n_safe)
    )
