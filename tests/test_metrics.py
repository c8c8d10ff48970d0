"""Tests for AUC metrics and the evaluation job."""

import logging
import math

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from ridelens.jobs.evaluate import evaluate, evaluate_tables
from ridelens.plans import evaluation
from ridelens.schema import MissingColumnsError
from ridelens.sources.tables import create_literal_table
from tests.support import LABEL_SCHEMA

SCORES = st.sampled_from([0.0, -0.0, 0.5, 1.0, math.inf, math.nan, None]) | st.floats(
    -2, 2
)


def create_predictions_df(spark, rows):
    return create_literal_table(spark, rows, "label int, prediction double")


def test_approximate_reading_auc_is_close_to_exact(spark, medium_folder):
    exact_df = evaluation.reading_level_auc(spark, medium_folder)
    approx_df = evaluation.approx_reading_auc(spark, medium_folder)
    assert tuple(approx_df.first()) == pytest.approx(tuple(exact_df.first()), abs=0.002)


def test_evaluate_reads_csv_files_by_column_name(spark, tmp_path, caplog):
    (tmp_path / "scores.txt").write_text(
        "prediction,bookingID\n0.9,1\n0.1,1\n0.5,2\n0.95,3\n0.3,4\n"
    )
    (tmp_path / "labels.csv").write_bytes(
        b"bookingID,label\r\n1,0\r\n1,1\r\n2,0\r\n3,0\r\n9,1\r\n"
    )
    with caplog.at_level(logging.WARNING):
        report = evaluate(
            spark, str(tmp_path / "scores.txt"), str(tmp_path / "labels.csv")
        )
    assert report == (5, 5, 4, 1, 1, 2, 0.5)
    assert "1 of 4 predicted trips lack a label" in caplog.text
    with pytest.raises(MissingColumnsError, match="prediction"):
        evaluate(spark, str(tmp_path / "labels.csv"), str(tmp_path / "labels.csv"))


def test_single_class_warns_by_default_and_raises_in_strict_mode(spark, caplog):
    predictions = create_literal_table(
        spark, [(1, 0.2), (2, 0.4)], "bookingid bigint, prediction double"
    )
    labels = create_literal_table(spark, [(1, 1), (2, 1)], LABEL_SCHEMA)
    assert evaluate_tables(predictions, labels).auc is None
    assert "single class" in caplog.text
    with pytest.raises(ValueError, match="single class"):
        evaluate_tables(predictions, labels, strict=True)
