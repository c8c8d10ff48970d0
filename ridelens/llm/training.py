"""Shared helpers for the document classifiers: fold assignment, bounded training samples and prediction columns."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.documents import ID, TEXT

LABEL = "label"


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the document id as a string, modulo `num_folds`, is `fold`; false for null ids."""
    return (F.crc32(F.col(ID).cast("string")) % num_folds).eqNullSafe(fold)


def sample_by_id_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows of a narrow DataFrame by id hash, and mark the result for broadcast."""
    sample = df.orderBy(F.xxhash64(ID), ID).limit(max_rows).toArrow()
    return F.broadcast(df.sparkSession.createDataFrame(sample))


def sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `(doc_id, label)` for labelled documents sampled with `sample_by_id_hash`.

    Rows with a null id, or a label other than 0 or 1, are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy(ID)
        .agg(F.max(label_col).cast("int").alias(LABEL))
    )
    return sample_by_id_hash(
        valid_labels.join(docs.select(ID).distinct(), ID, "semi"), max_rows
    )


def gather_sample_texts(sample_df: DataFrame) -> DataFrame:
    """Deduplicate a sample to the maximum text per id, and return it as a single partition sorted by id."""
    texts = sample_df.groupBy(*sample_df.drop(TEXT).columns).agg(
        F.max(TEXT).alias(TEXT)
    )
    return texts.coalesce(1).sortWithinPartitions(ID)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a `predicted` column: 1 where `score` is at least 0.5, else 0."""
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
