"""Ranks and running totals over a whole table, without sorting it in one task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.functions.numeric import ColumnOrName
from ridelens.sources.storage import checkpoint
from ridelens.sources.tables import create_literal_table

RANGE_ID = "_range"

# Each pass of `find_kth_smallest` narrows its search to one of 2**RADIX_BITS buckets.
RADIX_BITS = 10


def partition_by_range(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Range-partition the rows by `order` and add the partition id as column `RANGE_ID`.

    Range boundaries are resampled on every action, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*order).withColumn(RANGE_ID, F.spark_partition_id())


class TotalOrder:
    """A checkpointed, range-partitioned DataFrame that supports global running totals.

    Totals are computed within each partition and then offset by the sums of the preceding partitions.
    """

    def __init__(self, df: DataFrame, *order: ColumnOrName):
        self.rows = checkpoint(partition_by_range(df, *order))
        self._so_far: WindowSpec = (
            Window.partitionBy(RANGE_ID)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def accumulate(self, measures: Mapping[str, Column]) -> dict[str, float]:
        """Add the running total of each measure to `rows` and return the grand totals. Measures must be non-null."""
        rows, totals = _with_offsets(self.rows, measures)
        self.rows = rows.withColumns(
            {
                name: F.col(name) + F.sum(measures[name]).over(self._so_far)
                for name in measures
            }
        )
        return totals


def compute_running_counts(
    df: DataFrame, by: str, value_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each condition up to and including each distinct value, within each group.

    Group totals are added as `<name>_total`. They are collected to the driver, so `by` must have low cardinality.
    """
    counts = df.groupBy(by, value_col).agg(
        *(
            F.count_if(condition).alias(f"_{name}")
            for name, condition in conditions.items()
        )
    )
    ordered = TotalOrder(counts, by, value_col)
    ordered.accumulate({name: F.col(f"_{name}") for name in conditions})
    totals = ordered.rows.groupBy(by).agg(
        *(F.sum(f"_{name}").alias(f"{name}_total") for name in conditions)
    )
    group_rows, offsets = [], [0] * len(conditions)
    for group, *group_totals in sorted(totals.collect()):
        group_rows.append((group, *group_totals, offsets))
        offsets = [offset + count for offset, count in zip(offsets, group_totals)]
    schema = StructType([*totals.schema, *StructType.fromDDL("_before array<bigint>")])
    rows = ordered.rows.join(
        create_literal_table(df.sparkSession, group_rows, schema), by
    )
    running_counts = (
        (F.col(name) - F.col("_before")[index]).alias(name)
        for index, name in enumerate(conditions)
    )
    return rows.select(value_col, *totals.columns, *running_counts)


def median(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the exact median of the rows counted in `count_col`, or null if there are none.

    Apply it to a group of `compute_running_counts` output.
    """
    doubled_count = 2 * F.col(count_col)
    total_count = F.col(f"{count_col}_total")
    return (
        F.min(F.when(doubled_count >= total_count, F.col(value_col))) / 2
        + F.min(F.when(doubled_count > total_count, F.col(value_col))) / 2
    )


def with_rank(df: DataFrame, name: str, *order: ColumnOrName) -> DataFrame:
    """Sort by `order` and add a global 1-based row number as column `name`."""
    # The lower 33 bits of `monotonically_increasing_id` hold the 0-based row index within the partition.
    local_rank = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1
    ordered = checkpoint(
        partition_by_range(df, *order)
        .sortWithinPartitions(*order)
        .withColumn("_place", local_rank)
    )
    rows, _ = _with_offsets(ordered, {name: F.lit(1)})
    return rows.withColumn(name, F.col(name) + F.col("_place")).drop(RANGE_ID, "_place")


def _with_offsets(
    rows: DataFrame, measures: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, float]]:
    """Add the sum of each measure over all preceding partitions to each row, and also return the grand totals."""
    partition_sums = rows.groupBy(RANGE_ID).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    totals, offsets = dict.fromkeys(measures, 0), []
    # Safe to collect and broadcast: there is only one row per shuffle partition.
    for sums in sorted(partition_sums.collect()):
        offsets.append((sums[RANGE_ID], *totals.values()))
        totals = {name: totals[name] + sums[name] for name in measures}
    offset_table = create_literal_table(
        rows.sparkSession, offsets, partition_sums.schema
    )
    return rows.join(F.broadcast(offset_table), RANGE_ID), totals


def find_kth_smallest(
    df: DataFrame, value: Column, get_k: Callable[[int], int]
) -> int | None:
    """Return the k-th smallest value of a 64-bit column, where k is `get_k(row_count)`, or None if k < 1.

    Uses radix select instead of a sort: each pass counts the values in at most 1,025 buckets and narrows to
    the one containing rank k. Uniformly distributed values take two passes for a million rows and four for a trillion.
    """
    low, high, rank = -(1 << 63), (1 << 63) - 1, None
    while True:
        shift = max(0, (high - low).bit_length() - RADIX_BITS)
        grouped = df.filter(value.between(low, high)).groupBy(
            F.shiftright(value, shift)
        )
        buckets = sorted(
            grouped.agg(F.count("*"), F.min(value), F.max(value)).collect()
        )
        if rank is None:
            row_count = sum(size for _, size, _, _ in buckets)
            rank = min(get_k(row_count), row_count)
            if rank < 1:
                return None
        for _, size, low, high in buckets:
            if rank <= size:
                break
            rank -= size
        if rank == 1 or low == high:
            return low
        if rank == size:
            return high


def is_among_smallest(
    df: DataFrame, value: Column, get_k: Callable[[int], int]
) -> Column:
    """Return a predicate matching exactly the `get_k(row_count)` smallest values of a column without duplicates."""
    threshold = find_kth_smallest(df, value, get_k)
    return F.lit(False) if threshold is None else value <= threshold
