"""The predict command: score every trip in a data folder with saved models and write the predictions."""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ridelens.functions.numeric import total
from ridelens.models.inputs import build_trip_inputs
from ridelens.models.store import ModelStore
from ridelens.session import run_concurrently
from ridelens.sources.delivery import DataFolder
from ridelens.sources.predictions import write_predictions
from ridelens.sources.storage import stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PredictionReport:
    """Summary of one model's run. Pass `path` to `read_predictions`; `files` is the folder with this run's CSV."""

    model_name: str
    model_type: str
    readings: int
    path: str
    files: str


def predict(
    spark: SparkSession,
    data_folder: str | DataFolder,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
) -> list[PredictionReport]:
    """Write predictions to `<output_path>/<model name>` for the named model, or every usable model at `model_path`.

    A model's stored tag determines how it is applied. All models share a single pass over the readings. A sensor
    column that is absent from every CSV file is treated as missing in all rows, with a warning.
    """
    store = ModelStore(spark, model_path)
    models = (
        store.load_all() if model_name is None else {model_name: store.load(model_name)}
    )
    needs_features = any(m.has_forest for m in models.values())
    needs_steps = any(m.has_network for m in models.values())
    trips = stage(
        build_trip_inputs(
            DataFolder.of(spark, data_folder).readings(all_columns=False),
            needs_features,
            needs_steps,
        )
    )
    reading_count = trips.agg(total("reading_rows")).first()[0]

    def score_and_write(name: str) -> PredictionReport:
        log.info(
            "scoring %d readings with model %r of type %s",
            reading_count,
            name,
            models[name].tag,
        )
        path = f"{output_path}/{_escape_folder_name(name)}"
        csv_folder = write_predictions(models[name].score_trips(trips), path)
        return PredictionReport(name, models[name].tag, reading_count, path, csv_folder)

    return run_concurrently(spark, score_and_write, models)


def _escape_folder_name(model_name: str) -> str:
    """Percent-encode characters that would hide the folder, allow path traversal or act as glob wildcards."""
    return (
        re.sub(
            r"^[_.]|[\x00-\x1f/:%*?\[\]{}\\]",
            lambda match: f"%{ord(match[0]):02X}",
            model_name,
        )
        or "%"
    )
