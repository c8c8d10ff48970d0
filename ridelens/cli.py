"""Command-line interface. Run with `python -m ridelens <command> ...` or through spark-submit."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from ridelens.jobs.compare import compare_models
from ridelens.jobs.drift import check_drift
from ridelens.jobs.evaluate import evaluate
from ridelens.jobs.explore import write_report
from ridelens.jobs.predict import predict
from ridelens.jobs.release import train_predict_evaluate
from ridelens.jobs.train import train
from ridelens.jobs.tune import LEAF_SIZES, tune_forest
from ridelens.models.trip_models import MODEL_CLASSES, StackModel
from ridelens.session import build_session
from ridelens.sources.delivery import DataFolder, LandingZone
from ridelens.sources.predictions import export_predictions, read_predictions
from ridelens.sources.versions import get_published_folder
from ridelens.streaming.ingest import ingest_files

DATA_HELP = "folder with features/*.csv and labels/*.csv, or with readings.parquet and trip_labels.parquet"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result as a single line of JSON."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ridelens").setLevel(logging.INFO)
    print(json.dumps(options.run(build_session(options.master), options)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridelens", description="Score trips as unsafe from phone sensor readings."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, **path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in path_args.items():
            subparser.add_argument(arg_name, help=help_text)
        if "data" in path_args:
            subparser.add_argument(
                "--features",
                metavar="PATTERN",
                help="files under data, such as '*/features/*.csv'",
            )
            subparser.add_argument(
                "--labels", metavar="PATTERN", help="label files under data"
            )
            subparser.add_argument(
                "--file-limit",
                type=int,
                metavar="FILES",
                help="read only the first feature files",
            )
        return subparser

    train_parser = add_command(
        "train", _train, data=DATA_HELP, model="where to publish the model"
    )
    train_parser.add_argument(
        "--sample", type=int, metavar="TRIPS", help="use only this many trips"
    )
    train_parser.add_argument(
        "--validate",
        type=float,
        metavar="RATIO",
        help="hold out this share of the trips",
    )
    train_parser.add_argument(
        "--seed", type=int, default=0, help="seed of the sample and the split"
    )

    tune_parser = add_command(
        "tune", _tune, data=DATA_HELP, model="where to publish the best forest"
    )
    tune_parser.add_argument(
        "--leaf-sizes",
        type=int,
        nargs="+",
        default=LEAF_SIZES,
        metavar="TRIPS",
        help="sizes to try",
    )
    tune_parser.add_argument("--folds", type=int, default=3, help="number of folds")
    tune_parser.add_argument(
        "--seed",
        type=int,
        default=0,
        help="seed of the split, the folds and the forests",
    )

    add_command("drift", _drift, data=DATA_HELP, delivery="folder to compare with it")

    predict_parser = add_command(
        "predict",
        _predict,
        data=DATA_HELP,
        model="saved model(s)",
        output="where to publish the CSV",
    )
    predict_parser.add_argument(
        "--name", help="the bundle to use; by default every usable one"
    )

    add_command(
        "export",
        _export,
        predictions="one model's output of predict, CSV or Parquet",
        output="a new folder",
    )

    evaluate_parser = add_command(
        "evaluate", _evaluate, predictions="CSV or Parquet", labels="CSV or Parquet"
    )
    evaluate_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on unlabelled predictions or a single class",
    )

    release_parser = add_command(
        "release",
        _release,
        data=DATA_HELP,
        test_data="held-back data",
        output="folder of this run",
    )
    for command_parser in (train_parser, release_parser):
        command_parser.add_argument(
            "--type",
            choices=MODEL_CLASSES,
            default=StackModel.name,
            help="kind of model",
        )

    add_command(
        "explore", _explore, data=DATA_HELP, output="where to publish the report"
    )
    add_command(
        "compare", _compare, data=DATA_HELP, output="where to publish the study"
    )
    ingest_parser = add_command(
        "ingest",
        _ingest,
        data="folder with features/*.csv",
        output="folder of the readings table",
    )
    ingest_parser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="FILES",
        help="by default all new files at once",
    )
    return parser


def _open_data_folder(spark: SparkSession, options: argparse.Namespace) -> DataFolder:
    return DataFolder(
        spark, options.data, options.features, options.labels, options.file_limit
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Fit a model, save it and optionally validate it."""
    data_folder = _open_data_folder(spark, options)
    report = train(
        spark,
        options.type,
        data_folder,
        options.model,
        options.sample,
        options.validate,
        options.seed,
    )
    metric_names = ("training_trips", "validation_trips", "validation_auc")
    return {"model": get_published_folder(spark, options.model)} | {
        name: getattr(report, name) for name in metric_names
    }


def _tune(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Choose the forest's leaf size by cross-validation, then refit, save and validate it."""
    report = tune_forest(
        spark,
        _open_data_folder(spark, options),
        options.model,
        options.leaf_sizes,
        options.folds,
        options.seed,
    )
    metric_names = ("heldout_auc", "best_leaf", "validation_auc")
    return {"model": get_published_folder(spark, options.model)} | {
        name: getattr(report, name) for name in metric_names
    }


def _drift(spark: SparkSession, options: argparse.Namespace) -> list:
    """Compare the trip features of a delivery with those of the training data."""
    return [
        row.asDict()
        for row in sorted(
            check_drift(
                spark, _open_data_folder(spark, options), options.delivery
            ).collect()
        )
    ]


def _export(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Write stored predictions as plain CSV files directly into a new folder."""
    export_predictions(read_predictions(spark, options.predictions), options.output)
    return {"files": options.output}


def _predict(spark: SparkSession, options: argparse.Namespace) -> list:
    """Score every trip of a data folder."""
    return list(
        map(
            asdict,
            predict(
                spark,
                _open_data_folder(spark, options),
                options.model,
                options.output,
                options.name,
            ),
        )
    )


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Measure the exact ROC AUC of predictions."""
    return evaluate(
        spark, options.predictions, options.labels, options.strict
    )._asdict()


def _release(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Train, predict and evaluate in a row, skipping the stages that are done."""
    release = train_predict_evaluate(
        spark,
        _open_data_folder(spark, options),
        options.test_data,
        options.output,
        options.type,
    )
    return release._asdict() | {"evaluation": release.evaluation._asdict()}


def _explore(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Write the tables behind the exploratory charts."""
    tables = write_report(spark, _open_data_folder(spark, options), options.output)
    return {
        "report": get_published_folder(spark, options.output),
        "tables": sorted(tables),
    }


def _compare(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Fit all models on one split and compare their test AUC."""
    summary = compare_models(spark, _open_data_folder(spark, options), options.output)[
        "summary"
    ]
    return {
        "report": get_published_folder(spark, options.output),
        "auc": {row.model: row.auc for row in summary.collect()},
    }


def _ingest(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Append the feature files that arrived since the last run to a readings table."""
    ingest_files(
        _open_data_folder(spark, options).feature_files(),
        options.output,
        options.files_per_batch,
    ).catch_up()
    landing_zone = LandingZone(spark, options.output)
    return {
        "readings": landing_zone.readings().count(),
        "bad_lines": landing_zone.bad_lines().count(),
    }
