"""The evaluate command: compute the exact AUC of a prediction file against a label file."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.numeric import nan_to_null, total
from ridelens.operators.labels import count_and_resolve_labels
from ridelens.operators.metrics import auc_table
from ridelens.schema import PREDICTION, TRIP_ID
from ridelens.sources.predictions import read_labels, read_predictions
from ridelens.sources.storage import checkpoint

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """Evaluation metrics. `trips` counts predicted trips; `incomplete` ones lack a prediction or label and are excluded."""

    prediction_rows: int
    label_rows: int
    trips: int
    incomplete: int
    positives: int
    negatives: int
    auc: float | None


def evaluate_tables(
    predictions: DataFrame, labels: DataFrame, strict: bool = False
) -> Evaluation:
    """Aggregate predictions and labels to their maximum per trip and compute the AUC.

    Incomplete trips and single-class labels log a warning, or raise a `ValueError` if `strict` is set.
    """
    max_prediction = F.max(nan_to_null(PREDICTION)).alias(PREDICTION)
    trip_predictions = predictions.groupBy(TRIP_ID).agg(
        F.count("*").alias("prediction_rows"), max_prediction
    )
    trips = checkpoint(
        trip_predictions.join(count_and_resolve_labels(labels), TRIP_ID, "full")
    )
    counts = trips.agg(
        total("prediction_rows"), total("label_rows"), F.count("prediction_rows")
    )
    prediction_rows, label_rows, trip_count = counts.first()
    positives, negatives, auc = auc_table(trips).first()
    incomplete = trip_count - positives - negatives

    problems = []
    if incomplete:
        problems.append(
            f"{incomplete} of {trip_count} predicted trips lack a label or a usable prediction"
        )
    if auc is None:
        problems.append(
            f"the AUC is undefined for a single class ({positives} unsafe and {negatives} safe trips)"
        )
    if strict and problems:
        raise ValueError("; ".join(problems))
    for problem in problems:
        log.warning(problem)
    return Evaluation(
        prediction_rows, label_rows, trip_count, incomplete, positives, negatives, auc
    )


def evaluate(
    spark: SparkSession, prediction_path: str, label_path: str, strict: bool = False
) -> Evaluation:
    """Run `evaluate_tables` on two paths, each a CSV file, a folder of CSV files or a `.parquet` table."""
    return evaluate_tables(
        read_predictions(spark, prediction_path), read_labels(spark, label_path), strict
    )
