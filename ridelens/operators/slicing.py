"""Exact window functions and joins over skewed groups.

A booking that was left open can hold a third of all readings, and `Window.partitionBy(trip)` would
send them all to one task. `Slices` splits such a skewed ("long") group into consecutive slices, numbered
from 1, and partitions by (group, slice) instead. Non-skewed groups are not split and use slice 0.

Split points are rows from a small sample, which affects only load balancing, never the results.
Since sampled rows are actual input rows, the range from a split point to the k-th sampled row on either
side contains at least k rows. Replicating that range into the adjacent slice lets `lag` and sliding
window frames be computed with a single shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridelens.schema import ROW_NO, has_column
from ridelens.sources.storage import checkpoint
from ridelens.sources.tables import create_literal_table

SLICE_ROWS_SETTING = "spark.ridelens.sliceRows"
DEFAULT_SLICE_ROWS = 30_000

# Slice size scales up with the table to keep the slice count within this limit. This bounds a skewed group's
# sample and every table that this module collects or broadcasts, as those hold a few values per slice.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 64
# Boundaries are looked up in pages of up to 2**PAGE_BITS entries, so that no row is joined to a large array.
PAGE_BITS = 8
# Maximum number of skewed keys to push down to the scan as an IN filter.
MAX_LISTED_KEYS = 100

MAX_BROADCAST_ROWS = 200_000

SLICE_ID = "_slice"
IS_COPY = "_is_copy"


@dataclass(frozen=True, eq=False)
class Slices:
    """A plan for splitting skewed groups into slices. Rows are sorted by `order`, ascending with nulls last.

    `spread` assigns rows to slices, the other methods operate on its result, and `finish` removes the replicated
    rows and helper columns. If no group is skewed, they all reduce to plain windows and joins on `by`.

    `marks` has one row per skewed group with its sorted boundaries. These are the sort keys of the split
    points, each preceded and followed by the start and end of the replicated range if there is an overlap.
    `maybe_long` is a cheap predicate that matches all rows of skewed groups and is pushed down to the scan.
    """

    by: Sequence[str]
    order: Sequence[str]
    overlap: int = 0
    marks: DataFrame | None = None
    most_marks: int = 0
    maybe_long: Column | None = None

    @classmethod
    def plan(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str], overlap: int = 0
    ) -> "Slices":
        """Detect skewed groups and choose split points that give each row `overlap` neighbours on either side.

        This eagerly scans the key and order columns of `df` once; materialize it first if it is expensive to compute.
        """
        base_plan = cls(tuple(by), tuple(order), overlap)
        sample, step = _sample_rows(df.select(*by, *order), least_step=2 * overlap + 1)
        sample = checkpoint(sample)
        skewed_groups, scale_factor = _find_skewed_groups(sample, by, step)
        if skewed_groups is None:
            return base_plan
        boundaries = _collect_as_arrow(
            base_plan._choose_marks(
                sample.sample(1 / scale_factor, seed=1).repartition(*by).distinct(),
                step,
            )
        )
        if not boundaries.num_rows:
            return base_plan
        keys = boundaries[by[0]].unique().to_pylist()
        can_push_down = len(keys) <= MAX_LISTED_KEYS and None not in keys
        return replace(
            base_plan,
            marks=df.sparkSession.createDataFrame(boundaries),
            most_marks=pc.max(pc.list_value_length(boundaries["_marks"])).as_py(),
            maybe_long=F.col(by[0]).isin(keys) if can_push_down else F.lit(True),
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice. Frames may extend up to `overlap` rows on either side."""
        return Window.partitionBy(*self._partition).orderBy(
            *map(F.asc_nulls_last, self.order)
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign a slice id to each row, and replicate rows near a split point into the adjacent slice."""
        if self.marks is None:
            return df

        def get_slice_id(offset: int) -> Column:
            return F.expr(
                f"if(_is_long, int((_passed + {offset}) DIV {self._marks_per_cut}) + 1, 0)"
            )

        first_slice = get_slice_id(0)
        primary_slice = get_slice_id(self._marks_per_cut // 2)
        last_slice = get_slice_id(self._marks_per_cut - 1)
        rows = self._count_marks_passed(df).withColumn(
            SLICE_ID, F.explode(F.sequence(first_slice, last_slice))
        )
        return rows.withColumn(IS_COPY, F.col(SLICE_ID) != primary_slice).drop(
            "_is_long", "_passed"
        )

    def spread_apart(self, df: DataFrame) -> list[tuple[DataFrame, "Slices"]]:
        """Like `spread`, but return the non-skewed groups and any skewed groups separately, each with its `Slices`.

        Non-skewed groups are then partitioned by `by` alone, so aggregating them after a window needs no shuffle.
        This costs an extra scan of `df`, which is worthwhile if the aggregates are about as large as the input.
        """
        if self.marks is None:
            return [(df, self)]
        flagged = _left_join_null_safe(
            df, self.marks.select(*self.by, F.lit(True).alias("_is_long")), self.by
        )
        non_skewed_rows = flagged.filter(F.isnull("_is_long")).drop("_is_long")
        skewed_rows = self.spread(df.filter(self.maybe_long)).filter(
            F.col(SLICE_ID) > 0
        )
        return [
            (non_skewed_rows, Slices(self.by, self.order, self.overlap)),
            (skewed_rows, self),
        ]

    def drop_copies(self, rows: DataFrame) -> DataFrame:
        """Drop the replicated overlap rows, keeping each row only in its primary slice."""
        return rows if self.marks is None else rows.filter(~F.col(IS_COPY))

    def finish(self, rows: DataFrame) -> DataFrame:
        """Remove the replicated rows and helper columns that `spread` added."""
        return self.drop_copies(rows).drop(SLICE_ID, IS_COPY)

    def annotate(
        self,
        rows: DataFrame,
        stats: Mapping[str, Column],
        position: str | None = None,
        tail: int | None = None,
    ) -> DataFrame:
        """Add group-level aggregates to each row and, as column `position`, its 1-based row number in the group.

        Non-skewed groups use only window functions. Skewed groups get their aggregates and per-slice row
        offsets from an eager pre-aggregation. Pass `tail` if only the last `tail` rows of each group are
        needed; slices that contain none of them are then pruned before the shuffle.
        """
        window = self.window
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {name: stat.over(unbounded_window) for name, stat in stats.items()}
        if self.marks is None:
            if position:
                columns[position] = F.row_number().over(window).cast("bigint")
            return rows.withColumns(columns)
        if not stats and not position:
            return rows
        totals = self._long_totals(rows, stats, per_slice=bool(position))
        if stats:
            rows = _left_join_null_safe(
                rows,
                totals.filter(F.isnull(SLICE_ID)).select(*self.by, "_long"),
                self.by,
            )
            is_skewed = F.col(SLICE_ID) > 0
            columns = {
                name: F.when(is_skewed, F.col("_long")[name]).otherwise(window_stat)
                for name, window_stat in columns.items()
            }
        if position:
            rows = _left_join_null_safe(
                rows,
                totals.select(*self._partition, "_offset", "_later"),
                self._partition,
            )
            if tail is not None:
                rows = rows.filter(F.coalesce("_later", F.lit(0)) < tail)
            running_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            columns[position] = F.coalesce("_offset", F.lit(0)) + F.count_if(
                ~F.col(IS_COPY)
            ).over(running_window)
        return rows.withColumns(columns).drop("_long", "_offset", "_later")

    def join(self, rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join rows to a lookup table of any size that has one row per group.

        The slice id acts as the salt: a skewed group's lookup row is replicated once per slice.
        Rows already partitioned by `window` are not shuffled again.
        """
        if self.marks is not None:
            slice_count = (F.size("_marks") / self._marks_per_cut + 1).cast("int")
            lookup = _replicate_per_slice(
                lookup,
                self.marks.select(*self.by, slice_count.alias("_slices")),
                self.by,
            )
        return rows.join(lookup, list(self._partition), how)

    @property
    def _partition(self) -> tuple[str, ...]:
        return tuple(self.by) if self.marks is None else (*self.by, SLICE_ID)

    @property
    def _marks_per_cut(self) -> int:
        return 3 if self.overlap else 1

    def _count_marks_passed(self, df: DataFrame) -> DataFrame:
        """Add the skew flag `_is_long` and `_passed`, the number of the group's boundaries at or before each row.

        Uses a multi-level index: each row joins to one small page of boundaries per level, from coarse
        to fine, and runs a binary search on it.
        """
        rows = df.withColumns({"_place": self._place(), "_passed": F.lit(0)})
        bits = self.most_marks.bit_length()
        for stride_bits in reversed(range(0, bits, PAGE_BITS)):
            stride = 1 << stride_bits
            span = 1 << (stride_bits + PAGE_BITS)
            page = F.expr(
                f"filter(slice(_marks, _passed + 1, {span}), (mark, no) -> (no + 1) % {stride} = 0)"
            )
            page_starts = self.marks.withColumn(
                "_passed", F.expr(f"explode(sequence(0, size(_marks), {span}))")
            )
            pages = page_starts.select(*self.by, "_passed", page.alias("_page"))
            rows = _left_join_null_safe(rows, pages, [*self.by, "_passed"]).withColumn(
                "_at", F.lit(0)
            )
            for bit in reversed(range(min(PAGE_BITS, bits - stride_bits))):
                probe_index = f"_at + {1 << bit}"
                rows = rows.withColumn(
                    "_at",
                    F.expr(
                        f"if(get(_page, {probe_index} - 1) <= _place, {probe_index}, _at)"
                    ),
                )
            updates = {
                "_passed": F.expr(f"_passed + _at * {stride}"),
                "_is_long": F.isnotnull("_page"),
            }
            rows = rows.withColumns(updates).drop("_page", "_at")
        return rows.drop("_place")

    def _long_totals(
        self, rows: DataFrame, stats: Mapping[str, Column], per_slice: bool
    ) -> DataFrame:
        """Aggregate `stats` for each skewed group into the struct `_long`, on a row with a null slice id.

        With `per_slice`, the same pass also counts the rows before and after each slice.
        The result is collected eagerly so that later actions do not recompute it.
        """
        skewed_rows = self.drop_copies(rows).filter(
            self.maybe_long & (F.col(SLICE_ID) > 0)
        )
        stats_struct = F.struct(
            F.count("*").alias("_rows"),
            *(stat.alias(name) for name, stat in stats.items()),
        )
        grouping_sets = [self.by, self._partition] if per_slice else [self.by]
        totals = skewed_rows.groupingSets(grouping_sets, *self._partition).agg(
            stats_struct.alias("_long")
        )
        if per_slice:
            row_count = F.sum(F.when(F.isnotnull(SLICE_ID), F.col("_long._rows")))
            ordered_window = Window.partitionBy(*self.by).orderBy(SLICE_ID)
            preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            running_window = ordered_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            following_count = row_count.over(
                Window.partitionBy(*self.by)
            ) - row_count.over(running_window)
            totals = totals.withColumns(
                {"_offset": row_count.over(preceding_window), "_later": following_count}
            )
        return rows.sparkSession.createDataFrame(_collect_as_arrow(totals))

    def _place(self) -> Column:
        """Return a struct sort key with the same ordering as `window`."""
        return F.struct(
            *(
                field
                for name in self.order
                for field in (F.isnull(name).alias(f"no_{name}"), name)
            )
        )

    def _choose_marks(self, sample: DataFrame, step: int) -> DataFrame:
        """Return the boundaries that split each group every `step` sampled rows, leaving at least `step` in the last slice."""
        unbounded_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rank = F.row_number().over(self.window) - 1
        size = F.count("*").over(unbounded_window)
        ranked = sample.withColumns({"_rank": rank, "_size": size})
        nearest_split = F.round(F.col("_rank") / step) * step
        is_boundary = F.abs(F.col("_rank") - nearest_split).isin(0, self.overlap)
        boundaries = ranked.filter(
            is_boundary & nearest_split.between(step, F.col("_size") - step)
        )
        return boundaries.groupBy(*self.by).agg(
            F.sort_array(F.collect_list(self._place())).alias("_marks")
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    """Join rows to a lookup table with one row per group (inner, left, semi or anti), salting skewed keys.

    Neither side needs to be small. Without skewed keys this is a plain join, which Spark may broadcast.
    """
    sample, step = _sample_rows(rows.select(*by))
    skewed_groups, _ = _find_skewed_groups(sample, by, step)
    if skewed_groups is None:
        return rows.join(lookup, list(by), how)
    # Both salts are deterministic across task retries.
    salt = F.xxhash64(ROW_NO) if has_column(rows, ROW_NO) else F.spark_partition_id()
    slice_id = F.coalesce(F.pmod(salt, F.col("_slices")).cast("int") + 1, F.lit(0))
    salted = (
        _left_join_null_safe(rows, skewed_groups, by)
        .withColumn(SLICE_ID, slice_id)
        .drop("_slices")
    )
    return salted.join(
        _replicate_per_slice(lookup, skewed_groups, by), [*by, SLICE_ID], how
    ).drop(SLICE_ID)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    """Broadcast-join a narrow lookup table if its row count is small enough, otherwise fall back to `salted_join`."""
    broadcast_lookup = broadcast_if_small(lookup)
    return (
        salted_join(rows, lookup, by, how)
        if broadcast_lookup is None
        else rows.join(broadcast_lookup, list(by), how)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """The table, computed right away and marked for broadcast; None if it has over `MAX_BROADCAST_ROWS` rows."""
    first_rows = _collect_as_arrow(df.limit(MAX_BROADCAST_ROWS + 1))
    if first_rows.num_rows > MAX_BROADCAST_ROWS:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(first_rows))


def _sample_rows(df: DataFrame, least_step: int = 1) -> tuple[DataFrame, int]:
    """Return a small sample of `df` and the number of sampled rows per slice."""
    slice_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    step = max(min(SAMPLES_PER_SLICE, slice_rows), least_step)
    return df.sample(min(1.0, step / slice_rows), seed=0), step


def _find_skewed_groups(
    sample: DataFrame, by: Sequence[str], step: int
) -> tuple[DataFrame | None, float]:
    """Return the groups that fill at least two slices, with their slice count as `_slices`, or None if there are none.

    Also returns the factor by which the slice size was scaled up to stay within `MAX_SLICES`.
    """
    sizes = sample.groupBy(*by).agg((F.count("*") / step).alias("_slices"))
    largest_groups = (
        sizes.filter("_slices >= 2").orderBy(F.desc("_slices")).take(MAX_SLICES)
    )
    if not largest_groups:
        return None, 1.0
    # After scaling the slice size by this factor, any group excluded by the limit above fits in a single slice.
    scale_factor = max(
        1.0, sum(group["_slices"] for group in largest_groups) / MAX_SLICES
    )
    skewed_groups = create_literal_table(
        sample.sparkSession, largest_groups, sizes.schema
    )
    return (
        skewed_groups.withColumn(
            "_slices", F.ceil(F.col("_slices") / scale_factor).cast("int")
        ),
        scale_factor,
    )


def _replicate_per_slice(
    lookup: DataFrame, skewed_groups: DataFrame, by: Sequence[str]
) -> DataFrame:
    slice_ids = F.coalesce(F.sequence(F.lit(1), "_slices"), F.array(F.lit(0)))
    return (
        _left_join_null_safe(lookup, skewed_groups, by)
        .withColumn(SLICE_ID, F.explode(slice_ids))
        .drop("_slices")
    )


def _collect_as_arrow(per_slice: DataFrame) -> pa.Table:
    """Collect as an Arrow table, casting to a nullable schema because Arrow rejects null structs with non-nullable fields."""
    return per_slice.select(
        *(F.col(f.name).cast(f.dataType) for f in per_slice.schema.toNullable())
    ).toArrow()


def _left_join_null_safe(
    rows: DataFrame, per_slice: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join on null-safe key equality, broadcasting `per_slice`, whose size is bounded by `MAX_SLICES`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        F.broadcast(per_slice.withColumnsRenamed(key_aliases)), join_conditions, "left"
    ).drop(*key_aliases.values())
