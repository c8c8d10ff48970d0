"""Incremental updates to a per-trip table (features, scores) as new readings are delivered."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.joins import keep_trips, get_trip_ids
from ridelens.operators.key_filter import prefilter_with_range
from ridelens.schema import READING_COLUMNS, ROW_NO, TRIP_ID, require_columns
from ridelens.sources.storage import checkpoint
from ridelens.sources.versions import VERSION, AppendTable, KeyedTable

INITIAL_BUILD = "first build"
COLUMNS = (ROW_NO, *READING_COLUMNS)


class IncrementalTripTable:
    """A persisted table with one row per trip, where each delivery recomputes only the trips it contains.

    `compute` transforms raw readings into those rows. A late-arriving reading changes its trip's bias and the
    windows of adjacent readings, so an affected trip is recomputed from all its readings. `initial_readings`
    are not copied; deliveries are logged under `path`, alongside the table and an index from trips to
    deliveries. A merge scans only the matching deliveries and shuffles only the affected trips.

    If `numbered_afresh` is set, `row_no` restarts in each delivery, and timestamp ties are broken by
    delivery order first. Otherwise `row_no` continues across deliveries and is the only tiebreaker.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compute: Callable[[DataFrame], DataFrame],
        initial_readings: DataFrame | None = None,
        numbered_afresh: bool = True,
    ):
        self.table = KeyedTable(spark, f"{path}/table", [TRIP_ID])
        self._deliveries = AppendTable(spark, f"{path}/deliveries")
        self._index = KeyedTable(spark, f"{path}/index", [TRIP_ID, "delivery"])
        self._compute = compute
        self._first = initial_readings
        self._numbered_afresh = numbered_afresh

    def build(self) -> None:
        """Build the table from the initial readings, unless it has already been built."""
        if self._first is not None and not self.table.find(INITIAL_BUILD):
            self.table.upsert(self._compute(self._first), INITIAL_BUILD)

    def merge(self, delivery: DataFrame, name: str) -> None:
        """Merge a delivery idempotently: retrying the same `name` is a no-op, or completes an interrupted merge."""
        tag = f"delivery {name}"
        with self.table.listed_once(), self._deliveries.listed_once(), self._index.listed_once():
            self.build()
            if self.table.find(tag):
                return
            readings = require_columns(delivery, COLUMNS, "the delivery").select(
                *COLUMNS
            )
            version = self._deliveries.append(
                readings.sortWithinPartitions(TRIP_ID), tag
            )
            trips = checkpoint(get_trip_ids(self._deliveries.scan([version])))
            affected = keep_trips(
                prefilter_with_range(self._history_of(trips), trips, TRIP_ID), trips
            )
            sequenced = (
                affected.withColumn(ROW_NO, F.struct(VERSION, ROW_NO))
                if self._numbered_afresh
                else affected
            )
            self.table.upsert(self._compute(sequenced.drop(VERSION)), tag)

    def merge_report(self, name: str) -> DataFrame:
        """Return the table as of the named delivery, with each row's `previous` values and its `merge_action`.

        The action is 'inserted' for a new trip, 'updated' for a recomputed trip, and 'unchanged' otherwise.
        """
        version = self.table.find(f"delivery {name}")
        if version is None:
            raise LookupError(f"no delivery named {name!r} has been merged")
        after = self.table.read(as_of=version.number)
        before = (
            self.table.read(as_of=version.number - 1)
            if self.table.live(version.number - 1)
            else after.limit(0)
        )
        previous = before.select(TRIP_ID, F.struct("*").alias("previous"))
        delivery_df = self.table.spark.read.parquet(
            self._deliveries.find(version.tag).path
        )
        affected_trips = get_trip_ids(delivery_df).withColumn("_touched", F.lit(True))
        action = (
            F.when(F.isnull("previous"), "inserted")
            .when(F.col("_touched"), "updated")
            .otherwise("unchanged")
        )
        joined = after.join(previous, TRIP_ID, "left").join(
            affected_trips, TRIP_ID, "left"
        )
        return joined.withColumn("merge_action", action).drop("_touched")

    def _history_of(self, trips: DataFrame) -> DataFrame:
        """Update the index, then return the initial readings and all deliveries that contain any of `trips`."""
        versions = self._deliveries.live()
        indexed_tags = {version.tag for version in self._index.history()}
        for version in versions:
            if version.tag not in indexed_tags:
                entries = get_trip_ids(self._deliveries.scan([version])).withColumn(
                    "delivery", F.lit(version.number)
                )
                self._index.upsert(entries, version.tag)
        delivery_ids = {
            row.delivery
            for row in self._index.read(trips).select("delivery").distinct().collect()
        }
        history = self._deliveries.scan(
            [version for version in versions if version.number in delivery_ids]
            or versions[-1:]
        )
        return (
            history
            if self._first is None
            else history.union(self._first.select(*COLUMNS, F.lit(0)))
        )
