"""Data profiling and quality reports to review before training."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.durations import trip_minute
from ridelens.functions.numeric import finite_or_null, is_finite, nan_to_null, total
from ridelens.operators.features import TRIP_FEATURES, trip_features
from ridelens.operators.joins import label_readings, count_rows_per_trip
from ridelens.operators.labels import count_and_resolve_labels
from ridelens.schema import LABEL, SAFE, SENSORS, TRIP_ID, UNSAFE

SEQUENCE_LENGTHS = (50, 100, 200, 400, 800)
PERCENTILES = (1, 25, 50, 75, 95, 99)
SKETCH_MERGE_GROUPS = 256


def dataset_counts(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a single row with counts of readings, label rows, trips and trips usable for training."""
    trips = count_rows_per_trip(readings).join(
        count_and_resolve_labels(labels), TRIP_ID, "full"
    )
    has_readings = F.col("reading_rows").isNotNull()
    return trips.agg(
        total("reading_rows").alias("reading_rows"),
        total("label_rows").alias("label_rows"),
        F.count_if(has_readings).alias("trips"),
        F.count_if(has_readings & F.col(LABEL).isNotNull()).alias("labelled_trips"),
        F.count_if(has_readings & (F.col(LABEL) == UNSAFE)).alias("unsafe_trips"),
        F.coalesce(F.max("reading_rows"), F.lit(0)).alias("largest_trip_rows"),
    )


def sensor_report(readings: DataFrame) -> DataFrame:
    """Profile each sensor: null, NaN and usable row counts, min and max, and the number of trips with no values."""
    per_trip_aggs = [
        F.struct(
            F.count(name).alias("filled"),
            F.count(value).alias("usable"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        ).alias(name)
        for name, value in zip(SENSORS, map(nan_to_null, SENSORS))
    ]
    sensor_summaries = [
        F.struct(
            F.lit(name).alias("sensor"),
            (total("rows") - total(f"{name}.filled")).alias("null_rows"),
            (total(f"{name}.filled") - total(f"{name}.usable")).alias("nan_rows"),
            total(f"{name}.usable").alias("value_rows"),
            F.min(f"{name}.low").alias("min_value"),
            F.max(f"{name}.high").alias("max_value"),
            F.count_if(F.col(f"{name}.usable") == 0).alias("blank_trips"),
        )
        for name in SENSORS
    ]
    trips = readings.groupBy(TRIP_ID).agg(F.count("*").alias("rows"), *per_trip_aggs)
    return trips.agg(F.array(*sensor_summaries).alias("lines")).select(
        F.inline_outer("lines")
    )


def find_invalid_trips(readings: DataFrame) -> DataFrame:
    """The trips with null or infinite features, and which features those are."""

    def find_matching_features(predicate: Callable[[str], Column]) -> Column:
        return F.array_compact(
            F.array(*(F.when(predicate(name), name) for name in sorted(TRIP_FEATURES)))
        )

    null_features = find_matching_features(F.isnull)
    infinite_features = find_matching_features(lambda name: ~is_finite(name))
    trips = trip_features(readings, F.count("*").alias("reading_rows"))
    checked_df = trips.select(
        TRIP_ID,
        "reading_rows",
        null_features.alias("null_features"),
        infinite_features.alias("infinite_features"),
    )
    return checked_df.filter(F.size("null_features") + F.size("infinite_features") > 0)


def sequence_coverage(
    readings: DataFrame, lengths: Sequence[int] = SEQUENCE_LENGTHS
) -> DataFrame:
    """Count retained readings, truncated readings and padding steps for each candidate sequence length."""
    trip_length = F.col("reading_rows")
    trip_count = F.count("*")

    def summarize_coverage(length: int) -> Column:
        retained_count = total(F.least(trip_length, F.lit(length)))
        return F.struct(
            F.lit(length).alias("max_len"),
            trip_count.alias("trips"),
            F.count_if(trip_length > length).alias("cut_trips"),
            retained_count.alias("kept_readings"),
            (total(trip_length) - retained_count).alias("cut_readings"),
            (trip_count * length - retained_count).alias("padding_steps"),
        )

    return (
        count_rows_per_trip(readings)
        .agg(F.array(*map(summarize_coverage, lengths)).alias("lines"))
        .select(F.inline_outer("lines"))
    )


def sensor_quantiles(
    readings: DataFrame,
    labels: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of each sensor's finite values for safe, unsafe and unlabelled readings.

    Sketches are merged in two stages. Input partitions are assigned round-robin to `SKETCH_MERGE_GROUPS` groups,
    and each group reduces its sketch to evenly spaced quantiles. These are weighted by group size and are few
    enough to sort.
    """
    # Sketching, merging and quantile spacing each contribute at most a quarter of `rank_error`.
    num_quantiles = round(4 / rank_error)
    probabilities = F.split(
        F.lit(",".join(str(i / num_quantiles) for i in range(1, num_quantiles + 1))),
        ",",
    ).cast("array<double>")
    sketches = [
        F.struct(
            F.lit(name).alias("sensor"),
            F.count(value).alias("weight"),
            F.percentile_approx(value, probabilities, num_quantiles).alias("ranked"),
        )
        for name, value in zip(SENSORS, map(finite_or_null, SENSORS))
    ]
    cohort = (
        F.when(F.col(LABEL) == SAFE, "safe")
        .when(F.col(LABEL) == UNSAFE, "unsafe")
        .otherwise("unlabelled")
    )
    group_keys = {
        "cohort": cohort,
        "lane": F.spark_partition_id() % SKETCH_MERGE_GROUPS,
    }
    labelled_df = label_readings(readings, labels, "left").withColumns(group_keys)
    sketches_df = labelled_df.groupBy(*group_keys).agg(F.array(*sketches).alias("all"))
    quantiles_df = sketches_df.select("cohort", F.inline_outer("all")).withColumn(
        "value", F.explode("ranked")
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("cohort", "sensor").orderBy("value")
    )
    total_weight = F.sum("weight").over(Window.partitionBy("cohort", "sensor"))
    cdf_df = quantiles_df.withColumns(
        {
            "share": cumulative_weight / total_weight,
            "value_rows": F.round(total_weight / num_quantiles).cast("bigint"),
        }
    )
    candidates_df = cdf_df.withColumn(
        "pct", F.explode(F.lit(list(percentiles)))
    ).filter("100 * share >= pct")
    return candidates_df.groupBy("cohort", "sensor", "pct", "value_rows").agg(
        F.min("value").alias("estimate")
    )


def active_trips_per_minute(readings: DataFrame, last_minute: int = 120) -> DataFrame:
    """Return the reading count and approximate distinct trip count for each minute of elapsed trip time."""
    valid_df = readings.filter(is_finite("second") & (F.col("second") >= 0))
    minute = F.least(trip_minute("second"), F.lit(last_minute)).cast("int")
    trip_count = F.approx_count_distinct(TRIP_ID, rsd=0.01)
    return valid_df.groupBy(minute.alias("trip_minute")).agg(
        F.count("*").alias("reading_rows"), trip_count.alias("trips")
    )
