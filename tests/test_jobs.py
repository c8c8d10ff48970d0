"""End-to-end job tests, from input folders to published outputs, checking accuracy on holdout trips."""

import json
from pathlib import Path
from statistics import mean

import pytest

from ridelens.cli import main
from ridelens.jobs.evaluate import evaluate
from ridelens.jobs.predict import predict
from ridelens.models.forest import ForestSettings
from ridelens.sources.predictions import read_predictions
from tests.planted import generate_synthetic_trips, write_as_csv
from tests.support import collect_column, compute_pairwise_auc

SMALL_FOREST_SETTINGS = ForestSettings(trees=10, min_leaf=10)


def assert_reported_auc_above_threshold(
    rows, split, score_col="prediction", auc_col="validation_auc", threshold=0.95
):
    holdout_rows = [row for row in rows if split is None or row.split == split]
    expected = compute_pairwise_auc(
        [row.label for row in holdout_rows], [row[score_col] for row in holdout_rows]
    )
    assert all(
        0 <= row[score_col] <= 1 and row[auc_col] == pytest.approx(expected)
        for row in rows
    )
    assert expected > threshold


def test_predict_reads_all_files_and_warns_on_missing_sensors(
    spark, small_folder, tmp_path, caplog
):
    (tmp_path / "features").mkdir()
    for trip_id, filename in enumerate(["_a.csv", "b.csv"]):
        (tmp_path / "features" / filename).write_text(
            f"bookingID,second\n{trip_id},0\n"
        )
    (report,) = predict(
        spark, str(tmp_path), small_folder, str(tmp_path / "out"), "forest"
    )
    assert collect_column(read_predictions(spark, report.path), "bookingid") == [0, 1]
    assert "gyro_z, speed" in caplog.text


def test_evaluate_returns_same_result_for_csv_and_parquet(
    spark, awkward_folder, tmp_path
):
    paths = [
        f"{awkward_folder}/{name}.parquet" for name in ("outside_scores", "trip_labels")
    ]
    for i, path in enumerate(paths):
        spark.read.parquet(path).write.csv(f"{tmp_path}/{i}", header=True)
    assert evaluate(spark, f"{tmp_path}/0", f"{tmp_path}/1") == evaluate(spark, *paths)


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and parses its JSON output."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_cli_accepts_daily_folder_glob_and_file_limit(run, tmp_path):
    daily_folders = [
        write_as_csv(tmp_path / f"day-{i}", *generate_synthetic_trips(5, seed=i))
        for i in range(3)
    ]
    for limit_args, num_trips in ([], 15), (["--file-limit", 2], 5):
        *_, speed_drift = run(
            "drift",
            tmp_path,
            daily_folders[0],
            "--features",
            "day-*/features/*.csv",
            *limit_args,
        )
        assert (
            speed_drift["feature"],
            speed_drift["train_trips"],
            speed_drift["ks_distance"] == 0,
        ) == ("speed_max", num_trips, num_trips == 5)


def test_cli_runs_end_to_end_on_csv_folders(spark, run, tmp_path):
    data_folder = write_as_csv(tmp_path / "data", *generate_synthetic_trips(400))
    train_report = run(
        "train", data_folder, tmp_path / "model", "--type", "rf", "--validate", 0.3
    )
    assert (
        train_report["validation_trips"] == 120
        and train_report["validation_auc"] > 0.95
    )

    (predict_report,) = run(
        "predict", data_folder, tmp_path / "model", tmp_path / "scores"
    )
    assert predict_report["model_type"] == "aggregation_v0"
    assert (
        run("evaluate", predict_report["files"], f"{data_folder}/labels")["auc"] > 0.95
    )

    run("export", predict_report["path"], tmp_path / "plain")
    assert (
        spark.read.csv(
            str(tmp_path / "plain"), header=True, recursiveFileLookup=True
        ).count()
        == 400
    )
