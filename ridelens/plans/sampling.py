"""Queries that sample or split data at the trip level and report row counts per trip."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.operators import sampling
from ridelens.operators.joins import label_trips, get_trip_ids
from ridelens.operators.ranking import with_rank
from ridelens.operators.readings import build_chart_series
from ridelens.operators.sampling import SPLIT
from ridelens.operators.slicing import lookup_join
from ridelens.plans.exploration import trip_projection
from ridelens.schema import LABEL, TRIP_ID, Dataset
from ridelens.session import run_concurrently
from ridelens.sources.tables import read_dataset, read_table

SAMPLE_SIZES = (6000, 100)


def _count_dataset_rows_per_trip(dataset: Dataset) -> DataFrame:
    tagged_df = dataset.readings.select(TRIP_ID, F.lit(True).alias("is_reading")).union(
        dataset.labels.select(TRIP_ID, F.lit(False))
    )
    is_reading = F.col("is_reading")
    return tagged_df.groupBy(TRIP_ID).agg(
        F.count_if(is_reading).alias("reading_rows"),
        F.count_if(~is_reading).alias("label_rows"),
    )


def trip_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a large and a small sample of trips, with reading and label row counts per trip."""
    dataset = read_dataset(spark, folder)

    def summarize_sample(size: int) -> DataFrame:
        ranked_df = with_rank(
            _count_dataset_rows_per_trip(sampling.sample_trips(dataset, size)),
            "slot",
            TRIP_ID,
        )
        return ranked_df.select(
            F.lit(size).alias("sample_size"),
            "slot",
            TRIP_ID,
            "reading_rows",
            "label_rows",
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, summarize_sample, SAMPLE_SIZES)
    )


def validation_split(
    spark: SparkSession, folder: str, ratio: float = 0.3, seed: int = 0
) -> DataFrame:
    """Return each trip's assignment in an exact train/validation split, with its reading and label row counts."""
    splits = sampling.split_trips(read_dataset(spark, folder), ratio, seed)
    count_dfs = (
        _count_dataset_rows_per_trip(dataset).withColumn(SPLIT, F.lit(split_name))
        for split_name, dataset in splits.items()
    )
    return reduce(DataFrame.union, count_dfs).select(
        TRIP_ID, SPLIT, "reading_rows", "label_rows"
    )


def stable_trip_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's split before and after late readings arrive, using a stable split that never reassigns trips."""
    initial_df = read_table(spark, folder, "readings").select(
        TRIP_ID, F.lit(True).alias("known")
    )
    combined_df = initial_df.union(
        read_table(spark, folder, "late_readings").select(TRIP_ID, F.lit(False))
    )
    split_col = sampling.stable_side()
    return combined_df.groupBy(TRIP_ID).agg(
        F.when(F.max("known"), split_col).alias("first_split"),
        split_col.alias("second_split"),
        F.count("*").alias("reading_rows"),
    )


def example_trip_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled chart series for a random sample of five safe and five unsafe trips."""
    dataset = read_dataset(spark, folder)
    examples_df = sampling.sample_by_label(
        label_trips(get_trip_ids(dataset.readings), dataset.labels)
    )
    return build_chart_series(
        lookup_join(dataset.readings, examples_df, [TRIP_ID], "inner"), keep=[LABEL]
    )


def example_trips_per_label(spark: SparkSession, folder: str) -> DataFrame:
    """List the trips in `example_trip_series` with their reading count and duration."""
    speed_df = example_trip_series(spark, folder).filter(F.col("series") == "speed")
    trips = speed_df.groupBy(LABEL, TRIP_ID).agg(
        F.count("*").alias("reading_rows"), F.max("second").alias("second_max")
    )
    rank_in_label = F.row_number().over(Window.partitionBy(LABEL).orderBy(TRIP_ID))
    return trips.select(
        LABEL, rank_in_label.alias("slot"), TRIP_ID, "reading_rows", "second_max"
    )


def projection_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the PCA projection to 2,000 trips so it fits a scatter plot."""
    ranked_df = with_rank(
        sampling.sample_rows(trip_projection(spark, folder)), "slot", TRIP_ID
    )
    return ranked_df.select(F.col("slot").cast("int"), TRIP_ID, LABEL, "pc1", "pc2")
