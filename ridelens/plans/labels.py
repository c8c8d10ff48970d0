"""Queries that check labels and how they join to readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import joins, labels
from ridelens.sources.tables import read_table


def resolved_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate to one label per trip, resolving conflicts as unsafe."""
    return labels.resolve_labels(read_table(spark, folder, "trip_labels"))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count safe and unsafe labels before and after conflict resolution."""
    return labels.compute_label_balance(read_table(spark, folder, "trip_labels"))


def duplicate_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips with more than one label row."""
    return labels.find_duplicate_labels(read_table(spark, folder, "trip_labels"))


def unmatched_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips that have readings or a label, but not both."""
    return joins.find_unmatched_trips(
        read_table(spark, folder, "readings"), read_table(spark, folder, "trip_labels")
    )


def join_cardinality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether readings and scores can be joined to the raw labels without row fan-out."""
    raw_labels = read_table(spark, folder, "trip_labels")

    def check_join(join_name: str, table: str, cardinality: str) -> DataFrame:
        report_df = joins.build_cardinality_report(
            read_table(spark, folder, table), raw_labels, cardinality
        )
        return report_df.select(F.lit(join_name).alias("join_name"), "*")

    return check_join("readings_labels", "readings", "m:1").union(
        check_join("scores_labels", "outside_scores", "1:1")
    )
