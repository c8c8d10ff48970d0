import os

import pytest

from ridelens.models.inputs import build_trip_inputs
from ridelens.operators.joins import label_trips
from ridelens.session import build_session
from ridelens.sources.storage import stage
from ridelens.sources.tables import read_dataset
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.planted import generate_synthetic_trips, write_as_parquet
from tests.support import TINY_SLICES_CONF, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, small_folder):
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), models_from=small_folder
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory, small_folder):
    return write_empty_tables(tmp_path_factory.mktemp("empty"), like=small_folder)


@pytest.fixture
def tiny_slices(spark):
    with settings(spark, TINY_SLICES_CONF):
        yield


@pytest.fixture(scope="session")
def planted_folder(tmp_path_factory):
    return write_as_parquet(
        tmp_path_factory.mktemp("planted"), *generate_synthetic_trips(400)
    )


@pytest.fixture(scope="session")
def planted_inputs(spark, planted_folder):
    readings, labels = read_dataset(spark, planted_folder)
    return stage(label_trips(build_trip_inputs(readings), labels))
